SELECT event_date, event_type, count(*) AS event_count, count(impression_id) AS linked_events,
       count(DISTINCT impression_id) AS linked_impressions
FROM $dated_events
GROUP BY ALL
