SELECT user_id, item_id, 'popularity' AS retrieved_via, pop FROM $askers, $popular_candidates
