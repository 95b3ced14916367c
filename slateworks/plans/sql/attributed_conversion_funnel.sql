WITH shown AS (
    SELECT impression_id, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS impression_date, category
    FROM event_log
    WHERE event_type = 'impression' AND impression_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY impression_id ORDER BY ts, event_id) = 1
), outcomes AS (
    SELECT impression_id, event_type, min(ts) AS ts, sum(value) AS value FROM event_log GROUP BY ALL
)
SELECT impression_date, category, count(*) AS impressions, count(clicks.ts) AS clicked, count(carts.ts) AS carted,
       count(purchases.ts) AS purchased, clicked / impressions AS ctr,
       count(purchases.ts) FILTER (carts.ts IS NOT NULL) / nullif(carted, 0) AS cart_conversion,
       CAST(coalesce(sum(purchases.value), 0) AS DECIMAL(20, 2)) AS revenue,
       avg(epoch_us(purchases.ts) - epoch_us(clicks.ts)) / 1e6 AS mean_purchase_delay_s
FROM shown
LEFT JOIN (FROM outcomes WHERE event_type = 'click') AS clicks USING (impression_id)
LEFT JOIN (FROM outcomes WHERE event_type = 'add_to_cart') AS carts USING (impression_id)
LEFT JOIN (FROM outcomes WHERE event_type = 'purchase') AS purchases USING (impression_id)
GROUP BY impression_date, category
