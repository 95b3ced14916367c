WITH pending AS (
    SELECT * FROM (
        SELECT DISTINCT file_name, CAST(strptime(split_part(file_name, '_', 2), '%Y%m%d') AS DATE) AS event_date
        FROM backfill_lines WHERE file_name LIKE 'events%'
    ) WHERE event_date NOT IN (SELECT load_day FROM backfill_ledger)
), staged AS (
    SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS event_date FROM $staged_events
), replaced AS (
    SELECT * FROM $dated_events ANTI JOIN pending USING (event_date)
    UNION ALL BY NAME
    SELECT * FROM staged SEMI JOIN pending USING (file_name, event_date)
    QUALIFY row_number() OVER (PARTITION BY event_id, ts ORDER BY file_name, line_no) = 1
), stored AS (
    SELECT *, false AS spilled FROM replaced
    UNION ALL BY NAME
    SELECT *, true AS spilled FROM staged ANTI JOIN replaced USING (event_id, ts) WHERE file_name LIKE 'spill%'
    QUALIFY row_number() OVER (PARTITION BY event_id, ts ORDER BY file_name, line_no) = 1
), days AS (
    SELECT event_date, row_count,
           CASE WHEN load_day IS NOT NULL THEN 'skipped'
                WHEN event_date IN (SELECT event_date FROM pending) THEN 'loaded' ELSE 'other' END AS status
    FROM (SELECT event_date FROM stored UNION SELECT event_date FROM pending UNION SELECT load_day FROM backfill_ledger)
    LEFT JOIN backfill_ledger ON load_day = event_date
)
SELECT event_date, status,
       if(status = 'loaded', count(*) FILTER (NOT spilled), row_count) AS ledger_rows,
       count(event_id) AS stored_rows,
       count(*) FILTER (spilled) AS spill_rows,
       count(*) FILTER (event_type = 'impression') AS impressions,
       count(*) FILTER (event_type = 'click') AS clicks,
       count(*) FILTER (event_type = 'purchase') AS purchases,
       CAST(sum(if(event_type = 'purchase', value, 0)) AS DECIMAL(20, 2)) AS revenue
FROM days LEFT JOIN stored USING (event_date)
GROUP BY event_date, status, row_count
