SELECT user_id AS msg_key, row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) AS user_seq,
       strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f+00:00') AS ts_text, * EXCLUDE (ingested_at)
FROM event_log
