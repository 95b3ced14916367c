WITH counts AS (
    SELECT time_bucket(INTERVAL 15 MINUTES, ts) + to_minutes(ahead) AS window_end, item_id, count(*) AS clicks
    FROM event_log, (VALUES (15), (30), (45), (60)) AS windows (ahead)
    WHERE event_type = 'click' GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY window_end ORDER BY clicks DESC, item_id) AS INT) AS rank
FROM counts
QUALIFY rank <= 200
