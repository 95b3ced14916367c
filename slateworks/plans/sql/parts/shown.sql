-- Every impression, and whether a click shares its impression_id.
SELECT *, coalesce(impression_id IN (SELECT impression_id FROM event_log WHERE event_type = 'click'), false) AS hit
FROM event_log
WHERE event_type = 'impression'
