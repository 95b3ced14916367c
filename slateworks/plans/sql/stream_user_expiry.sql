SELECT user_id, live_since, expires_at, impressions, clicks, revenue,
       coalesce(array_to_string(taste_texts, ','), '') AS category_clicks,
       coalesce(array_to_string(recent, ','), '') AS recent_items
FROM $live_users
