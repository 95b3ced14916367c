SELECT request_id, user_id, coalesce(k, 10) AS k, cold_start, impressions, clicks,
       coalesce(array_to_string(taste_texts, ','), '') AS category_clicks,
       coalesce(array_to_string(recent[:20], ','), '') AS recent_items
FROM rec_requests JOIN $askers USING (user_id)
WHERE coalesce(k, 10) BETWEEN 1 AND 50
