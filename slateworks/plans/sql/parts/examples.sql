-- The labelled impressions with every point-in-time counter.
WITH history AS (
    SELECT *, event_type = 'click' AS hit, row_number() OVER (ORDER BY ts, event_type = 'click', event_id) AS step
    FROM event_log WHERE event_type IN ('impression', 'click')
), counters AS (
    -- The frames include the current row, which is an impression wherever the counters are used.
    SELECT event_id, ts,
           count(*) FILTER (hit) OVER of_item AS item_clicks_before,
           count(*) FILTER (NOT hit) OVER of_item - 1 AS item_impressions_before,
           count(*) FILTER (hit) OVER (PARTITION BY user_id, category ORDER BY step) AS user_category_clicks_before,
           count(*) FILTER (hit) OVER of_user AS user_clicks_before,
           count(*) FILTER (NOT hit) OVER of_pair - 1 AS user_item_impressions_before,
           count(*) FILTER (hit AND category = 'action') OVER of_user AS user_clicks_action_before,
           count(*) FILTER (hit AND category = 'comedy') OVER of_user AS user_clicks_comedy_before,
           count(*) FILTER (hit AND category = 'drama') OVER of_user AS user_clicks_drama_before,
           count(*) FILTER (hit AND category = 'docu') OVER of_user AS user_clicks_docu_before,
           count(*) FILTER (hit AND category = 'sports') OVER of_user AS user_clicks_sports_before,
           count(*) FILTER (hit AND category = 'music') OVER of_user AS user_clicks_music_before,
           count(*) FILTER (hit AND category = 'kids') OVER of_user AS user_clicks_kids_before,
           count(*) FILTER (hit AND category = 'horror') OVER of_user AS user_clicks_horror_before,
           count(*) FILTER (hit AND category = 'reality') OVER of_user AS user_clicks_reality_before,
           count(*) FILTER (hit AND category = 'news') OVER of_user AS user_clicks_news_before
    FROM history
    WINDOW of_item AS (PARTITION BY item_id ORDER BY step), of_user AS (PARTITION BY user_id ORDER BY step),
           of_pair AS (PARTITION BY user_id, item_id ORDER BY step)
)
SELECT *, (item_clicks_before + 1) / (item_impressions_before + 20) AS item_ctr_before,
       (user_category_clicks_before + 1) / (user_clicks_before + 20) AS user_category_share_before
FROM $labelled JOIN counters USING (event_id, ts)
