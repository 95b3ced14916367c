SELECT call_id, ts, max(rank) AS list_size,
       CAST(count(DISTINCT model_score) FILTER (rank <= 10) AS INT) AS distinct_top10,
       CAST(count(DISTINCT model_score) FILTER (rank <= 30) AS INT) AS distinct_top30
FROM $served_entries
GROUP BY ALL
