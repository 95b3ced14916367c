SELECT request_id AS call_id, user_id, requested_at AS ts, cold_start, NOT cold_start AS tower_eligible,
       CAST(count(rank) AS INT) AS list_size, CAST(count(*) FILTER (retrieved_via = 'two_tower') AS INT) AS tower_items,
       coalesce(string_agg(item_id, ',' ORDER BY rank), '') AS item_ids, min_by(reason, rank) AS reason,
       min_by(score, rank) AS top_score, min_by(model_score, rank) AS top_model_score,
       CAST(count(DISTINCT model_score) FILTER (rank <= 10) AS INT) AS distinct_top10,
       CAST(count(DISTINCT model_score) FILTER (rank <= 30) AS INT) AS distinct_top30
FROM $request_user_context JOIN rec_requests USING (request_id, user_id)
LEFT JOIN $recommend_for_requests USING (request_id, user_id, cold_start)
GROUP BY request_id, user_id, requested_at, cold_start
