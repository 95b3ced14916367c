WITH served_counts AS $stream_served_counts
SELECT *,
       (SELECT arg_max(total_lag, sampled_at) FROM $consumer_lag_history WHERE consumer_group = 'online-features')
       AS consumer_lag,
       (SELECT coalesce((epoch_us($as_of) - epoch_us(max(ts))) / 1e6, -1) FROM event_log) AS freshness_s,
       (SELECT ctr_1h FROM $live_traffic_panel) AS stream_ctr
FROM $concentration
