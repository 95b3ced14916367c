SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY tower_score DESC, user_id) AS INT) AS rank,
       user_id, tower_score
FROM (
    SELECT user_id, item_id, list_dot_product(vector, CAST(embedding AS DOUBLE[])) AS tower_score
    FROM $embedded_users, item_vectors
)
QUALIFY rank <= 20
