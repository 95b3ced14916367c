-- Each item's activity in each `span` of the caller's `spanned_events`.
SELECT span, item_id, max(category) AS category, max(price_tier) AS price_tier,
       count(*) FILTER (event_type = 'impression') AS impressions,
       count(*) FILTER (event_type = 'click') AS clicks,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       CAST(sum(if(event_type = 'purchase', value, 0)) AS DECIMAL(20, 2)) AS revenue,
       count(DISTINCT if(event_type = 'click', user_id, NULL)) AS distinct_users_clicked,
       avg(if(event_type = 'impression', position, NULL)) AS avg_position
FROM spanned_events
GROUP BY ALL
