SELECT user_id, item_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY tower_score DESC, item_id) AS INT) AS rank, tower_score
FROM (
    SELECT user_id, item_id, list_dot_product(vector, CAST(embedding AS DOUBLE[])) AS tower_score
    FROM $embedded_users, item_vectors
)
QUALIFY rank <= 200
