SELECT user_id,
       count(*) FILTER (event_type = 'impression') AS impressions,
       count(*) FILTER (event_type = 'click') AS clicks,
       count(*) FILTER (event_type = 'add_to_cart') AS add_to_carts,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       CAST(sum(if(event_type = 'purchase', value, 0)) AS DECIMAL(20, 2)) AS revenue, max(ts) AS last_seen_ts
FROM event_log
GROUP BY user_id
