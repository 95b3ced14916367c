SELECT item_id, count(*) AS clicks FROM event_log WHERE event_type = 'click' GROUP BY item_id
