SELECT item_id, count(*) AS pop, CAST(row_number() OVER (ORDER BY count(*) DESC, item_id) AS INT) AS rank
FROM event_log
WHERE event_type = 'click'
GROUP BY item_id
QUALIFY rank <= 200
