WITH checks (check_name, measure, passed) AS (
    SELECT 'orphan_clicks', count(*), count(*) = 0 FROM $orphan_outcomes WHERE event_type = 'click'
    UNION ALL
    SELECT 'orphan_purchases', count(*), count(*) = 0 FROM $orphan_outcomes WHERE event_type = 'purchase'
    UNION ALL
    SELECT 'missing_items', count(*), count(*) = 0 FROM $items_missing_from_catalog
    UNION ALL
    SELECT 'position_bias', arg_min(ctr, position) / nullif(arg_max(ctr, position), 0) AS ratio,
           coalesce(ratio > 1.8, count(*) > 0)
    FROM $ctr_by_position
    UNION ALL
    SELECT 'fatigue', max(if(impressions >= 5000, abs(relative_ctr - pow(0.55, exposure - 1)), 0)) AS distance,
           count(*) >= 2 AND distance < 0.12
    FROM $ctr_by_exposure
    UNION ALL
    SELECT 'diurnal', max(ratio_to_trough) AS ratio, coalesce(ratio > 2, false) FROM $hourly_traffic_profile
)
SELECT * FROM checks
UNION ALL
SELECT 'overall', count(*) FILTER (NOT passed), bool_and(passed) FROM checks
