-- What approx_daily_coverage estimates.
SELECT days.event_date, window_days, count(*) AS event_count, count(DISTINCT user_id) AS user_count,
       count(DISTINCT item_id) AS item_count, count(DISTINCT session_id) AS session_count
FROM (SELECT DISTINCT event_date, unnest([1, 7]) AS window_days FROM $dated_events) AS days
JOIN $dated_events AS events ON events.event_date BETWEEN days.event_date - window_days + 1 AND days.event_date
GROUP BY ALL
