-- Each event once for every trailing window that holds it.
SELECT * FROM event_log, (VALUES (1), (24), (168)) AS windows (window_hours)
WHERE ts >= $as_of - to_hours(window_hours) AND ts < $as_of
