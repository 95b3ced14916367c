WITH timed AS (
    SELECT *, date_trunc('minute', ts) AS minute_start, minute_start + to_minutes(16) AS closes_at,
           max(ingested_at) OVER () AS clock
    FROM event_log
)
SELECT minute_start,
       if(ingested_at >= closes_at, 'correction', if(clock >= closes_at, 'closed', 'open')) AS kind,
       count(*) AS events, count(*) FILTER (event_type = 'impression') AS impressions,
       count(*) FILTER (event_type = 'click') AS clicks, count(*) FILTER (event_type = 'add_to_cart') AS add_to_carts,
       count(*) FILTER (event_type = 'purchase') AS purchases
FROM timed
GROUP BY minute_start, kind
