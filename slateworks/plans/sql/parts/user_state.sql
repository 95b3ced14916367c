-- Each unexpired user of the caller's `history`, over their events since their last gap of more than 30 days.
WITH gaps AS (
    SELECT *, ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + to_hours(720) AS restarts FROM history
), live AS (
    SELECT * FROM gaps
    QUALIFY ts >= coalesce(max(ts) FILTER (restarts) OVER (PARTITION BY user_id), ts)
)
SELECT user_id, min(ts) AS live_since, max(ts) AS last_seen_ts, max(ts) + to_hours(720) AS expires_at,
       count(*) FILTER (event_type = 'impression') AS impressions,
       count(*) FILTER (event_type = 'click') AS clicks,
       count(*) FILTER (event_type = 'add_to_cart') AS add_to_carts,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       CAST(sum(if(event_type = 'purchase', value, 0)) AS DECIMAL(20, 2)) AS revenue,
       histogram(category) FILTER (event_type = 'click') AS taste,
       (list(item_id ORDER BY ts DESC, event_id DESC) FILTER (event_type = 'click'))[:50] AS recent
FROM live
GROUP BY user_id
HAVING expires_at >= $as_of
