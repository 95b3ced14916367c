WITH clicks AS (
    SELECT impression_id AS event_id, min(ts) AS first_click_ts FROM event_log WHERE event_type = 'click' GROUP BY 1
)
SELECT event_id, ts, user_id, item_id, label, first_click_ts FROM $labelled LEFT JOIN clicks USING (event_id)
