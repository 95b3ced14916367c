-- The candidates of the caller's `pools`, with both scores as served and the place that each gives them.
WITH ranker_inputs AS $pool_features, rounded AS (
    -- Going through text rounds the number as it is printed.
    SELECT * REPLACE (CAST(CAST(CAST(model_score AS TEXT) AS DECIMAL(20, 6)) AS DOUBLE) AS model_score),
           CAST(CAST(CAST(heuristic AS TEXT) AS DECIMAL(20, 6)) AS DOUBLE) AS score
    FROM $model_scores
)
SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS INT) AS heuristic_rank,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY model_score DESC, item_id) AS INT) AS model_rank
FROM rounded
