SELECT request_id, item_id, retrieved_via, pop, tower_score
FROM $request_user_context JOIN $blended_pools USING (user_id)
