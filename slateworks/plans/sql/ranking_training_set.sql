SELECT event_id, ts, user_id, item_id, session_id, category, position, is_new_user, price_tier,
       item_clicks_before, item_impressions_before, user_category_clicks_before, user_clicks_before,
       user_item_impressions_before, label
FROM $examples
