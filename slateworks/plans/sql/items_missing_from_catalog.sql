SELECT item_id, count(*) AS event_count, min(ts) AS first_ts, max(ts) AS last_ts
FROM event_log ANTI JOIN item_catalog USING (item_id)
GROUP BY item_id
