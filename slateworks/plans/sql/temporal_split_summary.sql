SELECT part AS split, count(*) AS row_count, count(*) FILTER (label = 1) AS positives, avg(label) AS positive_share,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT *, unnest([split, 'all']) AS part FROM $labelled)
GROUP BY part
