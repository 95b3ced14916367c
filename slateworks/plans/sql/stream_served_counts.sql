SELECT item_id, count(*) AS times_served, max(ts) AS last_served_ts
FROM $served_entries
WHERE item_id IS NOT NULL
GROUP BY item_id
