SELECT user_id, window_hours,
       count(*) FILTER (event_type = 'impression') AS impressions,
       count(*) FILTER (event_type = 'click') AS clicks,
       count(*) FILTER (event_type = 'add_to_cart') AS add_to_carts,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       CAST(sum(if(event_type = 'purchase', value, 0)) AS DECIMAL(20, 2)) AS revenue,
       count(DISTINCT if(event_type = 'click', item_id, NULL)) AS distinct_items_clicked,
       count(DISTINCT session_id) AS sessions, max(is_new_user) AS is_new_user, max(ts) AS last_seen_ts
FROM $windowed_events
GROUP BY ALL
