WITH spanned_events AS (SELECT *, window_hours AS span FROM $windowed_events)
SELECT * RENAME (span AS window_hours) FROM $item_activity
