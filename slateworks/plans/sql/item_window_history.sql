WITH spanned_events AS (
    SELECT *, CAST(event_date + CAST(days AS INT) AS TIMESTAMP) AT TIME ZONE 'UTC' AS span
    FROM $dated_events, generate_series(1, 7) AS later (days)
    WHERE span <= $as_of
)
SELECT * RENAME (span AS window_end), rank() OVER (PARTITION BY span ORDER BY clicks DESC) AS popularity_rank
FROM $item_activity
