SELECT date_trunc('minute', ts) AS minute_start, event_type, count(*) AS event_count
FROM event_log
WHERE ts > $as_of - to_minutes(15)
GROUP BY ALL
