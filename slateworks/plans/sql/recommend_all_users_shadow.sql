WITH pools AS (FROM $blended_pools SEMI JOIN event_log USING (user_id))
SELECT user_id, heuristic_rank AS rank, cold_start, item_id, retrieved_via, score, model_score, model_rank
FROM $pool_scores
WHERE rank <= 10
