SELECT DISTINCT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS call_date FROM serving_log
