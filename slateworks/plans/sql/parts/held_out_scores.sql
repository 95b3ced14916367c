-- One row per held-out example and scorer.
SELECT *, unnest(['model', 'heuristic', 'popularity']) AS scorer,
       round(unnest([model_score, heuristic_score, item_impressions_before]), 12) AS score
FROM $scored_examples
WHERE split = 'valid'
