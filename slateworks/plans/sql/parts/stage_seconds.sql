SELECT * FROM (
    SELECT ts, call_date, unnest(['retrieval', 'ranking', 'rerank']) AS stage,
           unnest([retrieval_s, ranking_s, rerank_s]) AS seconds
    FROM $calls
)
WHERE seconds IS NOT NULL
