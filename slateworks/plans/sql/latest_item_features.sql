SELECT item_id, event_id, ts, category, price_tier, item_impressions_before, item_clicks_before, item_ctr_before
FROM $examples
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY ts DESC, event_id DESC) = 1
