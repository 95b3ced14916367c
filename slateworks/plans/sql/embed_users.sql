SELECT user_id, CAST(generate_subscripts(vector, 1) - 1 AS INT) AS dim, unnest(vector) AS component
FROM $embedded_users
