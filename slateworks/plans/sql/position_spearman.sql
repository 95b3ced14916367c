WITH ranks AS (
    SELECT scorer, (rank() OVER by_score + count(*) OVER by_score) / 2 AS score_rank,
           (rank() OVER by_slot + count(*) OVER by_slot) / 2 AS slot_rank
    FROM $held_out_scores
    WINDOW by_score AS (PARTITION BY scorer ORDER BY score), by_slot AS (PARTITION BY scorer ORDER BY position)
)
SELECT scorer, count(score_rank) AS valid_rows, nullif(corr(score_rank, slot_rank), 'NaN') AS spearman
FROM (VALUES ('model'), ('heuristic')) AS scorers (scorer) LEFT JOIN ranks USING (scorer)
GROUP BY scorer
