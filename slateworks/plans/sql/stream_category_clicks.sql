SELECT user_id, category, count(*) AS clicks FROM event_log WHERE event_type = 'click' GROUP BY ALL
