SELECT call_id, ts, call_date, CAST(generate_subscripts(served, 1) AS INT) AS rank, unnest(served, max_depth := 2)
FROM $calls
