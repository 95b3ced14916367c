WITH last_rows AS (
    SELECT * FROM $examples WHERE split = 'train'
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY ts DESC, event_id DESC) = 1
), places AS (
    SELECT item_id, list_position(best, item_id) AS model_place, popular_place
    FROM $held_out_orders LEFT JOIN (
        SELECT item_id, row_number() OVER (ORDER BY item_impressions_before DESC, item_id) AS popular_place
        FROM last_rows
    ) USING (item_id)
)
SELECT k, count(item_id) AS held_out_clicks,
       count(*) FILTER (model_place <= k) / nullif(held_out_clicks, 0) AS model_recall,
       count(*) FILTER (popular_place <= k) / nullif(held_out_clicks, 0) AS popularity_recall,
       least(k / (SELECT count(*) FROM item_vectors), 1) AS chance_recall
FROM (VALUES (50), (100), (200)) AS depths (k) LEFT JOIN places ON true
GROUP BY k
