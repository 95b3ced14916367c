SELECT event_id, ts, event_type, user_id, item_id, impression_id
FROM event_log AS outcome
WHERE event_type IN ('click', 'purchase') AND NOT EXISTS (
    FROM event_log AS cause
    WHERE cause.impression_id = outcome.impression_id
      AND cause.event_type = if(outcome.event_type = 'click', 'impression', 'click')
)
