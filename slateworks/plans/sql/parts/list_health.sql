-- The gauges of the top-10 lists that the log's users get from the caller's `pools`.
WITH lists AS (
    FROM $pool_scores SEMI JOIN event_log USING (user_id) WHERE if(cold_start, heuristic_rank, model_rank) <= 10
), per_user AS (
    SELECT cold_start, bool_or(retrieved_via = 'two_tower') AS hit, count(DISTINCT model_score) AS distinct_scores
    FROM lists GROUP BY user_id, cold_start
), served_counts AS (
    SELECT count(*) AS times_served FROM lists GROUP BY item_id
)
SELECT * FROM (
    SELECT count(*) AS users, avg(CAST(hit AS INT)) FILTER (NOT cold_start) AS tower_hit_rate,
           avg(distinct_scores) AS mean_distinct_scores
    FROM per_user
), $concentration
