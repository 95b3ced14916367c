WITH rated AS (
    SELECT user_id, window_hours, impressions, clicks, add_to_carts, purchases, revenue, sessions,
           distinct_items_clicked, (clicks + 1) / (impressions + 20) AS ctr, (purchases + 1) / (clicks + 20) AS cvr
    FROM $user_window_activity
), last_hour AS (
    SELECT user_id, COLUMNS(* EXCLUDE (user_id, window_hours)) AS "\0_1h" FROM rated WHERE window_hours = 1
), last_day AS (
    SELECT user_id, COLUMNS(* EXCLUDE (user_id, window_hours)) AS "\0_1d" FROM rated WHERE window_hours = 24
), last_week AS (
    SELECT user_id, COLUMNS(* EXCLUDE (user_id, window_hours)) AS "\0_7d" FROM rated WHERE window_hours = 168
), tastes AS (
    SELECT user_id, COLUMNS(* EXCLUDE (user_id)) AS "affinity_\0" FROM (
        PIVOT $user_category_affinity
        ON category IN ('action', 'comedy', 'drama', 'docu', 'sports', 'music', 'kids', 'horror', 'reality', 'news')
        USING max(affinity) GROUP BY user_id
    )
), wide AS (
    SELECT * FROM last_hour FULL JOIN last_day USING (user_id) FULL JOIN last_week USING (user_id)
    LEFT JOIN tastes USING (user_id)
)
SELECT user_id, ifnull(COLUMNS(* EXCLUDE (user_id)), 0) AS "\0" FROM wide
