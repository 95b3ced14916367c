-- Each shown or clicked item of the caller's `history`.
SELECT item_id, count(*) FILTER (event_type = 'impression') AS impressions,
       count(*) FILTER (event_type = 'click') AS clicks,
       last(category ORDER BY ts, event_id) FILTER (event_type = 'impression') AS category,
       last(price_tier ORDER BY ts, event_id) FILTER (event_type = 'impression') AS price_tier
FROM history
WHERE event_type IN ('impression', 'click')
GROUP BY item_id
