WITH hours AS (
    SELECT CAST(hour(ts AT TIME ZONE 'UTC') AS INT) AS hour_of_day, count(*) AS impressions
    FROM event_log WHERE event_type = 'impression' GROUP BY ALL
)
SELECT *, row_number() OVER (ORDER BY impressions DESC, hour_of_day) = 1 AS is_peak,
       row_number() OVER (ORDER BY impressions, hour_of_day) = 1 AS is_trough,
       impressions / min(impressions) OVER () AS ratio_to_trough
FROM hours
