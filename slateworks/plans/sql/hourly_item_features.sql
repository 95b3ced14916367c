WITH rated AS (
    SELECT * EXCLUDE (category, price_tier), (clicks + 1) / (impressions + 20) AS ctr FROM $item_window_activity
), last_hour AS (
    SELECT item_id, COLUMNS(* EXCLUDE (item_id, window_hours)) AS "\0_1h" FROM rated WHERE window_hours = 1
), last_day AS (
    SELECT item_id, COLUMNS(* EXCLUDE (item_id, window_hours)) AS "\0_1d" FROM rated WHERE window_hours = 24
), last_week AS (
    SELECT item_id, COLUMNS(* EXCLUDE (item_id, window_hours)) AS "\0_7d" FROM rated WHERE window_hours = 168
), wide AS (
    SELECT *, rank() OVER (ORDER BY clicks_7d DESC) AS popularity_rank
    FROM (SELECT item_id, category, price_tier FROM $item_window_activity WHERE window_hours = 168)
    LEFT JOIN last_hour USING (item_id) LEFT JOIN last_day USING (item_id) LEFT JOIN last_week USING (item_id)
)
SELECT item_id, category, price_tier, ifnull(COLUMNS(* EXCLUDE (item_id, category, price_tier)), 0) AS "\0" FROM wide
