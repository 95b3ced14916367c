WITH popularity AS (
    SELECT coalesce(list(item_id ORDER BY positives DESC, item_id)[:200], []) AS popular FROM $item_sampling_log_q
), modes AS (
    SELECT unnest(['popularity_only', 'two_tower_only', 'blended']) AS mode
), pools AS (
    SELECT mode, item_id, popular,
           CASE mode WHEN 'popularity_only' THEN popular WHEN 'two_tower_only' THEN best[:200]
                     ELSE list_distinct(popular || best[:50]) END AS pool
    FROM $held_out_orders, popularity, modes WHERE NOT is_new_user
)
SELECT mode, count(item_id) AS held_out_clicks, avg(CAST(list_contains(pool, item_id) AS INT)) AS recall,
       avg(len(pool)) AS mean_pool_size, avg(len(list_intersect(pool, popular))) AS mean_overlap
FROM modes LEFT JOIN pools USING (mode)
GROUP BY mode
