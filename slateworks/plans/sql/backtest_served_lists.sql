WITH whole_log AS MATERIALIZED (
    FROM event_log, (SELECT first_ts AS cut FROM $temporal_split_summary WHERE split = 'valid')
), targets AS (
    SELECT DISTINCT user_id, item_id FROM whole_log WHERE event_type = 'click' AND ts >= cut
), trials AS (
    -- Serving as it is defined, on a log whose times are moved so that the cut is the present.
    WITH event_log AS MATERIALIZED (
        SELECT * REPLACE (ts + to_microseconds(epoch_us($as_of) - epoch_us(cut)) AS ts) FROM whole_log WHERE ts < cut
    ), rec_requests AS (
        FROM targets
    ), scored AS (
        SELECT 'two_tower_only' AS retrieval_mode, * FROM (WITH pools AS $routed_pools FROM $pool_scores)
        UNION ALL
        SELECT 'blended', * FROM (WITH pools AS $blended_pools FROM $pool_scores)
        UNION ALL
        SELECT 'popularity_only', * FROM (WITH pools AS $popular_pools FROM $pool_scores)
    )
    SELECT retrieval_mode, ranking_mode, cold_start, user_id,
           if(ranking_mode = 'model', model_rank, heuristic_rank) AS rank
    FROM targets JOIN $askers USING (user_id)
    CROSS JOIN (VALUES ('two_tower_only'), ('blended'), ('popularity_only')) AS retrieval (retrieval_mode)
    CROSS JOIN (VALUES ('model'), ('heuristic')) AS ranking (ranking_mode)
    LEFT JOIN scored USING (retrieval_mode, user_id, item_id, cold_start)
), per_user AS (
    SELECT retrieval_mode, ranking_mode, cold_start, count(rank) / count(*) AS pool_recall,
           count(*) FILTER (rank <= 10) / count(*) AS recall10,
           sum(if(rank <= 10, 1 / log2(rank + 1), 0))
           / list_sum([1 / log2(place + 2) FOR place IN range(least(count(*), 10))]) AS ndcg10
    FROM trials
    GROUP BY retrieval_mode, ranking_mode, cold_start, user_id
)
SELECT retrieval_mode, ranking_mode, cold_start, count(*) AS users, avg(pool_recall) AS pool_recall,
       avg(recall10) AS recall10, avg(ndcg10) AS ndcg10
FROM per_user
GROUP BY retrieval_mode, ranking_mode, cold_start
