SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS event_date FROM event_log
