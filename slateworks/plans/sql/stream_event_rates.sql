SELECT date_trunc('minute', ts) AS minute_start,
       count(*) FILTER (event_type = 'impression') AS impressions,
       count(*) FILTER (event_type = 'click') AS clicks,
       count(*) FILTER (event_type = 'add_to_cart') AS add_to_carts,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       if(impressions = 0, 0, clicks / impressions) AS ctr
FROM event_log
GROUP BY minute_start
