SELECT event_date, event_id, impression_id, event_type, user_id, item_id, session_id, surface, device,
       CAST(position AS TEXT) AS position, CAST(is_new_user AS TEXT) AS is_new_user, category,
       CAST(price_tier AS TEXT) AS price_tier, CAST(value AS TEXT) AS value,
       strftime(ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g+00:00') AS ts,
       strftime(ingested_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g+00:00') AS ingested_at
FROM $dated_events
