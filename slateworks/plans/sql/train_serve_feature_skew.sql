WITH pools AS (FROM $routed_pools SEMI JOIN event_log USING (user_id)), sides AS (
    SELECT *, false AS served FROM $examples WHERE split = 'valid'
    UNION ALL BY NAME
    SELECT *, true AS served FROM $pool_features
), numbers AS (
    SELECT served, CAST(COLUMNS([
        'is_new_user', 'price_tier', 'item_impressions_before', 'item_clicks_before', 'item_ctr_before',
        'user_clicks_before', 'user_category_clicks_before', 'user_category_share_before',
        'user_item_impressions_before'
    ]) AS DOUBLE)
    FROM sides
)
SELECT feature,
       avg(amount) FILTER (NOT served) AS training_mean, stddev_pop(amount) FILTER (NOT served) AS training_deviation,
       avg(amount) FILTER (served) AS serving_mean, stddev_pop(amount) FILTER (served) AS serving_deviation,
       count(*) FILTER (served AND amount IS NULL) AS serving_nulls,
       (serving_mean - training_mean) / nullif(training_deviation, 0) AS shift
FROM numbers UNPIVOT INCLUDE NULLS (amount FOR feature IN (COLUMNS(* EXCLUDE (served))))
GROUP BY feature
