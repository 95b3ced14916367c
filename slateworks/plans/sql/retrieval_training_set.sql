SELECT event_id, ts, user_id, item_id, category, is_new_user, price_tier,
       item_clicks_before, item_impressions_before, COLUMNS('^user_clicks_'), label
FROM $examples
