WITH pools AS $popular_pools, lists AS (
    SELECT user_id, list(item_id ORDER BY if(cold_start, heuristic_rank, model_rank)) AS best
    FROM $pool_scores GROUP BY user_id
), answers AS (
    SELECT request_id, cold_start, coalesce(best, [])[:k] AS served
    FROM $request_user_context LEFT JOIN lists USING (user_id)
)
SELECT request_id, if(served IS NULL, 'rejected', 'ok') AS status, cold_start,
       CAST(len(served) AS INT) AS item_count, array_to_string(served, ',') AS item_ids
FROM rec_requests LEFT JOIN answers USING (request_id)
