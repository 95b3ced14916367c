WITH scores AS (
    PIVOT (FROM $tower_features LEFT JOIN $tower_feature_statistics USING (feature))
    ON feature IN (
        'user_clicks_before', 'is_new_user', 'user_share_action', 'user_share_comedy', 'user_share_drama',
        'user_share_docu', 'user_share_sports', 'user_share_music', 'user_share_kids', 'user_share_horror',
        'user_share_reality', 'user_share_news',
        'price_tier', 'item_impressions_before', 'item_clicks_before', 'item_ctr_before'
    )
    USING max((amount - mean) / deviation) GROUP BY event_id, ts
), described AS (
    SELECT event_id, ts, item_id, split, label, list_position(genres, category) - 1 AS category_code
    FROM $labelled, $genres
)
SELECT * FROM described
JOIN (SELECT event_id, ts, COLUMNS(* EXCLUDE (event_id, ts)) AS "z_\0" FROM scores) USING (event_id, ts)
