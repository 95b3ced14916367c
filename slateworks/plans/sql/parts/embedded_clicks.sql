-- The clicked examples, each with the vector of its user at that moment.
WITH clicks AS (
    SELECT {event_id: event_id, ts: ts} AS owner, * FROM $labelled WHERE label = 1
), tower_inputs AS (
    SELECT owner, 'user' AS tower, category, map(list(feature), list(amount)) AS amounts
    FROM clicks JOIN $tower_features USING (event_id, ts) GROUP BY ALL
)
SELECT event_id, ts, item_id, is_new_user, split, vector FROM clicks JOIN $embedded USING (owner)
