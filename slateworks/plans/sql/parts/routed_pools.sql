-- Popular candidates for cold users, two-tower candidates for warm ones.
SELECT user_id, item_id, retrieved_via FROM $popular_pools JOIN $askers USING (user_id) WHERE cold_start
UNION ALL
SELECT user_id, item_id, 'two_tower' FROM $two_tower_candidates
