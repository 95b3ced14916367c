WITH fresh AS (SELECT item_id, list(component ORDER BY dim) AS vector FROM $refresh_item_embeddings GROUP BY item_id),
published AS (SELECT item_id, CAST(embedding AS DOUBLE[]) AS embedding FROM item_vectors)
SELECT item_id,
       CASE WHEN embedding IS NULL THEN 'missing' WHEN vector IS NULL THEN 'unshown' ELSE 'published' END AS status,
       list_dot_product(embedding, vector)
       / nullif(sqrt(list_dot_product(embedding, embedding) * list_dot_product(vector, vector)), 0) AS cosine
FROM published FULL JOIN fresh USING (item_id)
