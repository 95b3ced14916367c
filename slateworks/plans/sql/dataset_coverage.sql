SELECT count(DISTINCT user_id) AS user_count, count(DISTINCT item_id) AS item_count,
       count(DISTINCT session_id) AS session_count, min(event_date) AS first_date, max(event_date) AS last_date
FROM $dated_events
