WITH tower_inputs AS (
    SELECT item_id AS owner, 'item' AS tower, category, MAP {
        'price_tier': price_tier, 'item_impressions_before': item_impressions_before,
        'item_clicks_before': item_clicks_before, 'item_ctr_before': item_ctr_before
    } AS amounts
    FROM $latest_item_features
)
SELECT owner AS item_id, CAST(generate_subscripts(vector, 1) - 1 AS INT) AS dim, unnest(vector) AS component
FROM $embedded
