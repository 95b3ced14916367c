WITH followed AS (
    SELECT 'user' AS kind, user_id, '' AS item_id, to_hours(720) AS lifetime, event_type, ingested_at FROM event_log
    UNION ALL
    SELECT 'fatigue', user_id, item_id, to_hours(6), event_type, ingested_at
    FROM event_log WHERE event_type = 'impression'
), gaps AS (
    SELECT *, ingested_at > lag(ingested_at) OVER own + lifetime AS restarts
    FROM followed WINDOW own AS (PARTITION BY kind, user_id, item_id ORDER BY ingested_at)
), lives AS (
    SELECT *, count(*) FILTER (restarts) OVER own AS life
    FROM gaps WINDOW own AS (PARTITION BY kind, user_id, item_id ORDER BY ingested_at)
)
SELECT kind, user_id, item_id, min(ingested_at) AS live_since, max(ingested_at + lifetime) AS expired_at,
       count(*) FILTER (event_type = 'impression') AS impressions, count(*) FILTER (event_type = 'click') AS clicks
FROM lives
GROUP BY kind, user_id, item_id, life
HAVING expired_at < (SELECT max(ingested_at) FROM event_log)
