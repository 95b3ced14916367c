SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS event_date, count(*) AS stored_rows,
       count(*) FILTER (ts >= TIMESTAMPTZ '2026-02-13 00:00:00+00') AS visible_rows
FROM event_log
GROUP BY event_date
