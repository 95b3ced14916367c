SELECT call_id, rank, unnest(['score', 'model_score']) AS ranker, item_id, unnest([score, model_score]) AS value
FROM (SELECT * FROM $served_entries QUALIFY count(model_score) OVER (PARTITION BY call_id) > 0)
