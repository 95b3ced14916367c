-- Each warm user's vector.
WITH tower_inputs AS (
    SELECT user_id AS owner, 'user' AS tower, '' AS category, map(
        ['user_clicks_before', 'is_new_user'] || list_transform(genres, lambda genre: 'user_share_' || genre),
        [clicks, 0] || list_transform(genres, lambda genre: (coalesce(taste[genre], 0) + 1) / (clicks + 20))
    ) AS amounts
    FROM $live_users, $genres WHERE impressions >= 5
)
SELECT owner AS user_id, vector FROM $embedded
