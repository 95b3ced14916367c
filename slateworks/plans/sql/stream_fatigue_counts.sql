WITH history AS (FROM event_log)
SELECT * FROM $fatigue_state
