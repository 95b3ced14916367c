SELECT sampled_at, consumer_group, count(*) AS partition_count,
       CAST(sum(greatest(high_offset - if(committed_offset >= 0, committed_offset, low_offset), 0)) AS BIGINT)
       AS total_lag
FROM (SELECT DISTINCT * FROM offset_samples)
GROUP BY ALL
