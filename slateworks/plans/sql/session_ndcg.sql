WITH placed AS (
    SELECT scorer, session_id, label,
           row_number() OVER (PARTITION BY scorer, session_id ORDER BY score DESC, event_id, ts) AS place,
           row_number() OVER (PARTITION BY scorer, session_id ORDER BY label DESC) AS best_place
    FROM $held_out_scores
), measured AS (
    SELECT scorer, sum(label / log2(place + 1)) FILTER (place <= 10)
                   / sum(label / log2(best_place + 1)) FILTER (best_place <= 10) AS ndcg
    FROM placed GROUP BY scorer, session_id HAVING count(*) >= 2 AND sum(label) > 0
)
SELECT scorer, count(ndcg) AS sessions, coalesce(avg(ndcg), 0) AS ndcg10
FROM (VALUES ('model'), ('heuristic')) AS scorers (scorer) LEFT JOIN measured USING (scorer)
GROUP BY scorer
