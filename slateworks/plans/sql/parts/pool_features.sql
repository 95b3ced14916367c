-- The candidates of the caller's `pools`, with the ranker's features and the heuristic.
WITH counted AS (
    SELECT user_id, item_id, retrieved_via, cold_start, CAST(cold_start AS INT) AS is_new_user, price_tier, category,
           coalesce(items.impressions, 0) AS item_impressions_before, coalesce(items.clicks, 0) AS item_clicks_before,
           (item_clicks_before + 1) / (item_impressions_before + 20) AS item_ctr_before,
           users.clicks AS user_clicks_before,
           CAST(coalesce(taste[category], 0) AS BIGINT) AS user_category_clicks_before,
           (user_category_clicks_before + 1) / (user_clicks_before + 20) AS user_category_share_before,
           coalesce(seen, 0) AS user_item_impressions_before
    FROM pools JOIN $askers AS users USING (user_id)
    LEFT JOIN $stream_item_stats AS items USING (item_id)
    LEFT JOIN $stream_fatigue_counts USING (user_id, item_id)
)
SELECT *, (item_clicks_before + 1) / (greatest(item_impressions_before, 1) + 20)
          * (1 + user_category_clicks_before / greatest(user_clicks_before, 1))
          * pow(0.6, user_item_impressions_before) + if(cold_start, 2e-4 * item_clicks_before, 0) AS heuristic
FROM counted
