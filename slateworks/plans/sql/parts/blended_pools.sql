WITH popular AS $popular_candidates
SELECT * FROM $popular_pools
UNION ALL BY NAME
SELECT user_id, item_id, 'two_tower' AS retrieved_via, tower_score
FROM $two_tower_candidates
WHERE rank <= 50 AND item_id NOT IN (SELECT item_id FROM popular)
