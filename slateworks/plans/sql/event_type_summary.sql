SELECT event_type, count(*) AS event_count, max(ts) AS latest_ts FROM event_log GROUP BY event_type
