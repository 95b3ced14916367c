SELECT event_id, ts, split, CAST(is_new_user AS INT) AS is_new_user, price_tier, category,
       CAST(dense_rank() OVER (ORDER BY category) - 1 AS INT) AS category_code,
       item_impressions_before, item_clicks_before, item_ctr_before, user_clicks_before, user_category_clicks_before,
       user_category_share_before, user_item_impressions_before,
       label, if(label = 1, 1 / coalesce(theta, 0.05), 1) AS weight
FROM $examples LEFT JOIN $position_propensity USING (position)
