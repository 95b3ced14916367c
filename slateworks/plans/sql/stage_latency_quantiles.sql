SELECT time_bucket(INTERVAL 5 MINUTES, ts) AS window_start, stage, count(*) AS calls,
       quantile_cont(seconds, 0.5) AS p50_s, quantile_cont(seconds, 0.95) AS p95_s,
       quantile_cont(seconds, 0.99) AS p99_s
FROM $stage_seconds
GROUP BY ALL
