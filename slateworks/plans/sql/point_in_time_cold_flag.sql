WITH counted AS (
    SELECT *, count(*) FILTER (event_type = 'impression') OVER (
        PARTITION BY user_id ORDER BY ts, event_type != 'impression', event_id
        ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW
    ) AS impressions_before
    FROM event_log
)
SELECT event_id, ts, user_id, impressions_before, impressions_before < 5 AS is_cold,
       is_cold != is_new_user AS flag_differs
FROM counted
