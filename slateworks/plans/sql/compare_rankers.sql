WITH held_out AS $held_out_scores, pairs AS (
    SELECT scorer, (sign(hit.score - miss.score) + 1) / 2 AS won
    FROM held_out AS hit JOIN held_out AS miss USING (scorer) WHERE hit.label = 1 AND miss.label = 0
), aucs AS (
    SELECT avg(won) FILTER (scorer = 'model') AS model_auc, avg(won) FILTER (scorer = 'heuristic') AS heuristic_auc
    FROM pairs
), overall AS (
    SELECT count(*) AS valid_rows, count(*) FILTER (label = 1) AS valid_clicks,
           avg(-ln(greatest(if(label = 1, model_score, 1 - model_score), 1e-15))) AS model_log_loss,
           nullif(corr(model_score, heuristic_score), 'NaN') AS score_correlation
    FROM held_out WHERE scorer = 'model'
)
SELECT valid_rows, valid_clicks, model_auc, heuristic_auc, model_log_loss, score_correlation,
       coalesce(model_auc > heuristic_auc, false) AS model_wins
FROM overall, aucs
