SELECT count(*) FILTER (just_now AND event_type = 'impression') AS impressions,
       count(*) FILTER (just_now AND event_type = 'click') AS clicks,
       count(*) FILTER (just_now AND event_type = 'add_to_cart') AS add_to_carts,
       count(*) FILTER (just_now AND event_type = 'purchase') AS purchases,
       coalesce(count(*) FILTER (event_type = 'click') / nullif(count(*) FILTER (event_type = 'impression'), 0), 0)
       AS ctr_1h
FROM (SELECT event_type, ts > $as_of - to_minutes(1) AS just_now FROM event_log WHERE ts > $as_of - to_hours(1))
