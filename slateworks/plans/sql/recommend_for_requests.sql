WITH pools AS $routed_pools
SELECT request_id, if(cold_start, heuristic_rank, model_rank) AS rank, user_id, cold_start, item_id, score, model_score,
       if(cold_start, 'popularity (cold-start)', 'ranker') AS reason, retrieved_via, category, price_tier
FROM $request_user_context JOIN $pool_scores USING (user_id, cold_start)
WHERE rank <= k
