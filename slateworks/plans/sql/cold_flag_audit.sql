SELECT event_date, count(*) AS impressions, avg(CAST(is_new_user AS INT)) AS flagged_share,
       avg(CAST(is_cold AS INT)) AS cold_share, count(*) FILTER (is_new_user AND NOT is_cold) AS stuck_flags,
       count(*) FILTER (is_cold AND NOT is_new_user) AS missed_flags, flagged_share / 0.05 AS ratio_to_expected
FROM $dated_events JOIN $point_in_time_cold_flag USING (event_id, ts)
WHERE event_type = 'impression'
GROUP BY event_date
