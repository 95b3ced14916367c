WITH pools AS $popular_pools
SELECT request_id, heuristic_rank AS rank, user_id, cold_start, item_id, score,
       if(cold_start, 'popularity (cold-start)', 'online_ctr x fatigue x affinity') AS reason
FROM $request_user_context JOIN $pool_scores USING (user_id, cold_start)
WHERE rank <= k
