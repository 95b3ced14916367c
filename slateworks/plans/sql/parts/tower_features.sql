-- One row per example and input of a tower.
WITH inputs AS (
    SELECT event_id, ts, user_clicks_before, is_new_user,
           (COLUMNS('^user_clicks_(.+)_before$') + 1) / (user_clicks_before + 20) AS "user_share_\1",
           price_tier, item_impressions_before, item_clicks_before, item_ctr_before
    FROM $examples
), numbers AS (
    SELECT event_id, ts, CAST(COLUMNS(* EXCLUDE (event_id, ts)) AS DOUBLE) FROM inputs
)
SELECT * FROM (UNPIVOT numbers ON COLUMNS(* EXCLUDE (event_id, ts)) INTO NAME feature VALUE amount)
