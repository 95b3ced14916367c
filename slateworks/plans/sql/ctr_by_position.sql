SELECT position, count(*) AS impressions, count(*) FILTER (hit) AS clicked, clicked / impressions AS ctr
FROM $shown
GROUP BY position
