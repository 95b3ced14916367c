WITH timed AS (
    SELECT *, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start,
           call_id IN (SELECT call_id FROM $served_entries WHERE retrieved_via = 'two_tower') AS has_tower_item
    FROM $calls
), hours AS (
    SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM timed
)
SELECT hour_start, count(call_id) AS calls, avg(CAST(cold_start AS INT)) AS cold_share,
       count(*) FILTER (tower_eligible) AS eligible_calls,
       count(*) FILTER (tower_eligible AND has_tower_item) AS tower_hits,
       tower_hits / nullif(eligible_calls, 0) AS tower_hit_rate
FROM hours LEFT JOIN timed USING (hour_start)
GROUP BY hour_start
