WITH stored AS (
    SELECT * EXCLUDE (ingested_at), false AS inserted FROM event_log
    UNION ALL BY NAME
    SELECT *, true AS inserted FROM $topic_events ANTI JOIN event_log USING (event_id, ts)
)
SELECT * EXCLUDE (inserted), CAST(ts AT TIME ZONE 'UTC' AS DATE) AS event_date, inserted FROM stored
