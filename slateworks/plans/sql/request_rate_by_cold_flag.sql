SELECT time_bucket(INTERVAL 5 MINUTES, ts) AS window_start, cold_start, count(*) AS calls,
       count(*) / 300 AS calls_per_second
FROM $calls
GROUP BY ALL
