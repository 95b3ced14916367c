-- The caller's `ranker_inputs`, each with the click probability found by walking all trees.
WITH RECURSIVE inputs AS (
    SELECT *, {category: category, amounts: MAP {
        'is_new_user': CAST(is_new_user AS INT), 'price_tier': price_tier,
        'item_impressions_before': item_impressions_before, 'item_clicks_before': item_clicks_before,
        'item_ctr_before': item_ctr_before, 'user_clicks_before': user_clicks_before,
        'user_category_clicks_before': user_category_clicks_before,
        'user_category_share_before': user_category_share_before,
        'user_item_impressions_before': user_item_impressions_before
    }} AS profile
    FROM ranker_inputs
), profiles AS MATERIALIZED (
    SELECT profile, row_number() OVER () AS profile_no FROM (SELECT DISTINCT profile FROM inputs)
), tree_nodes AS MATERIALIZED (
    SELECT tree_id, generate_subscripts(nodes, 1) - 1 AS node_no, unnest(nodes, max_depth := 2) FROM ranker_trees
), walk (profile_no, tree_id, node_no) AS (
    SELECT profile_no, tree_id, 0 FROM profiles, ranker_trees
    UNION ALL
    SELECT profile_no, tree_id, if(coalesce(
        if(feature = 'category', list_contains(categories, profile.category), profile.amounts[feature] <= threshold),
        null_left
    ), left_node, right_node)
    FROM walk JOIN tree_nodes USING (tree_id, node_no) JOIN profiles USING (profile_no)
    WHERE feature IS NOT NULL
), sums AS (
    SELECT profile_no, sum(leaf) AS log_odds FROM walk JOIN tree_nodes USING (tree_id, node_no) GROUP BY profile_no
)
SELECT inputs.* EXCLUDE (profile), 1 / (1 + exp(-log_odds)) AS model_score
FROM inputs JOIN profiles ON inputs.profile IS NOT DISTINCT FROM profiles.profile JOIN sums USING (profile_no)
