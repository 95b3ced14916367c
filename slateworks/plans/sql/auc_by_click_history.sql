WITH held_out AS (
    SELECT *, CASE WHEN user_clicks_before = 0 THEN 'none' WHEN user_clicks_before < 20 THEN 'some' ELSE 'rich' END
              AS history
    FROM $held_out_scores
), pairs AS (
    SELECT history, scorer, (sign(hit.score - miss.score) + 1) / 2 AS won
    FROM held_out AS hit JOIN held_out AS miss USING (history, scorer) WHERE hit.label = 1 AND miss.label = 0
), aucs AS (
    SELECT history, avg(won) FILTER (scorer = 'model') AS model_auc,
           avg(won) FILTER (scorer = 'popularity') AS popularity_auc
    FROM pairs GROUP BY history
), sizes AS (
    SELECT history, count(*) AS valid_rows, count(*) FILTER (label = 1) AS valid_clicks
    FROM held_out WHERE scorer = 'model' GROUP BY history
)
SELECT * FROM sizes LEFT JOIN aucs USING (history)
