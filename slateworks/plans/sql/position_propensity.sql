WITH slots AS (
    SELECT position, count(*) AS impressions, count(*) FILTER (label = 1) AS clicked, clicked / impressions AS ctr
    FROM $labelled WHERE split = 'train' GROUP BY position
)
SELECT *, greatest(ctr / (SELECT ctr FROM slots WHERE position = 0), 0.05) AS theta FROM slots
