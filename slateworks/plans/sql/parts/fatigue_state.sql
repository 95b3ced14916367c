-- Each unexpired pair of the caller's `history`, over its impressions since its last gap of more than 6 hours.
WITH gaps AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY user_id, item_id ORDER BY ts) + to_hours(6) AS restarts
    FROM history WHERE event_type = 'impression'
), live AS (
    SELECT * FROM gaps
    QUALIFY ts >= coalesce(max(ts) FILTER (restarts) OVER (PARTITION BY user_id, item_id), ts)
)
SELECT user_id, item_id, count(*) AS seen, max(ts) + to_hours(6) AS expires_at
FROM live
GROUP BY user_id, item_id
HAVING expires_at >= $as_of
