WITH numbered AS (
    SELECT hit, CAST(row_number() OVER (PARTITION BY session_id, item_id ORDER BY ts, event_id) AS INT) AS exposure
    FROM $shown
), levels AS (
    SELECT exposure, count(*) AS impressions, count(*) FILTER (hit) AS clicked, clicked / impressions AS ctr
    FROM numbered WHERE exposure <= 4 GROUP BY exposure
)
SELECT *, coalesce(ctr / (SELECT nullif(ctr, 0) FROM levels WHERE exposure = 1), 0) AS relative_ctr FROM levels
