SELECT user_id, category, count(*) AS clicks, count(*) / sum(count(*)) OVER (PARTITION BY user_id) AS affinity
FROM $windowed_events
WHERE window_hours = 168 AND event_type = 'click'
GROUP BY user_id, category
