-- Each held-out click with all embedded items, best first.
SELECT event_id, ts, item_id, is_new_user, coalesce((
    SELECT list(items.item_id ORDER BY list_dot_product(vector, CAST(embedding AS DOUBLE[])) DESC, items.item_id)
    FROM item_vectors AS items
), []) AS best
FROM $embedded_clicks
WHERE split = 'valid'
