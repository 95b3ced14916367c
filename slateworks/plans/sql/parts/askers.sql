-- Every user of the log or of a request, with their state if they have one.
SELECT * REPLACE (coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks),
       coalesce(impressions, 0) < 5 AS cold_start
FROM (SELECT user_id FROM event_log UNION SELECT user_id FROM rec_requests WHERE user_id IS NOT NULL)
LEFT JOIN $live_users USING (user_id)
