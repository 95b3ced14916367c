-- The caller's `tower_inputs` (tower, category, and a map of amounts by feature), each with its embedding.
WITH standardized AS (
    SELECT *, if(tower = 'item', coalesce(category_vectors[list_position(genres, category)], repeat([0], 8)), [])
              || list_transform(features, lambda name, i: (amounts[name] - means[i]) / deviations[i]) AS x
    FROM tower_inputs JOIN tower_model USING (tower), $genres
), layered AS (
    SELECT *, list_transform(w1, lambda weights, i: greatest(list_dot_product(weights, x) + b1[i], 0)) AS hidden
    FROM standardized
)
SELECT owner, list_transform(w2, lambda weights, i: list_dot_product(weights, hidden) + b2[i]) AS vector FROM layered
