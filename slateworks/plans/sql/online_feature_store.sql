WITH history AS $topic_events, users AS $user_state, items AS $item_state, records (store_key, fields) AS (
    SELECT 'f:u:' || user_id || ':stats', MAP {
        'impressions': CAST(nullif(impressions, 0) AS TEXT), 'clicks': CAST(nullif(clicks, 0) AS TEXT),
        'add_to_cart': CAST(nullif(add_to_carts, 0) AS TEXT), 'purchase': CAST(nullif(purchases, 0) AS TEXT),
        'revenue': if(purchases > 0, CAST(revenue AS TEXT), NULL),
        'last_seen_ts': strftime(last_seen_ts AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f+00:00')
    } FROM users
    UNION ALL
    SELECT 'f:u:' || user_id || ':cat', CAST(taste AS MAP(TEXT, TEXT)) FROM users
    UNION ALL
    SELECT 'f:u:' || user_id || ':recent', map(CAST(range(len(recent)) AS TEXT[]), recent) FROM users
    UNION ALL
    SELECT 'f:u:' || user_id || ':seen:' || item_id, MAP {'count': CAST(seen AS TEXT)} FROM $fatigue_state
    UNION ALL
    SELECT 'f:i:' || item_id || ':stats', MAP {
        'impressions': CAST(nullif(impressions, 0) AS TEXT), 'clicks': CAST(nullif(clicks, 0) AS TEXT),
        'category': category, 'price_tier': CAST(price_tier AS TEXT)
    } FROM items
    UNION ALL
    SELECT 'f:pop:1h', MAP {item_id: CAST(clicks AS TEXT)} FROM items WHERE clicks > 0
)
SELECT * FROM (
    SELECT store_key, unnest(map_keys(fields)) AS field, unnest(map_values(fields)) AS field_value FROM records
)
WHERE field_value IS NOT NULL
