SELECT event_date, count(*) AS rows_before, count(*) FILTER (event_date >= DATE '2026-03-15' - 30) AS rows_after,
       event_date < DATE '2026-03-15' - 30 AS dropped
FROM $dated_events
GROUP BY event_date
