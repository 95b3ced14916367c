WITH ranker_inputs AS $examples
SELECT *, item_ctr_before * (1 + user_category_clicks_before / greatest(user_clicks_before, 1))
          * pow(0.6, user_item_impressions_before) AS heuristic_score
FROM $model_scores
