SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) AS INT) AS recency,
       item_id, ts AS clicked_at
FROM event_log
WHERE event_type = 'click'
QUALIFY recency <= 50
