-- The valid lines of the staged history.
WITH csv_lines AS (SELECT * FROM backfill_lines), typed AS (
    SELECT file_name, line_no, fields[1] AS event_id, fields[2] AS impression_id, fields[3] AS event_type,
           fields[4] AS user_id, fields[5] AS item_id, fields[6] AS session_id, fields[7] AS surface,
           fields[8] AS device,
           TRY_CAST(regexp_extract(fields[9], '^[+-]?\d+$') AS SMALLINT) AS position,
           CASE fields[10] WHEN 'true' THEN true WHEN 'false' THEN false END AS is_new_user,
           fields[11] AS category,
           TRY_CAST(regexp_extract(fields[12], '^[+-]?\d+$') AS SMALLINT) AS price_tier,
           TRY_CAST(fields[13] AS DECIMAL(10, 2)) AS value,
           TRY_CAST(regexp_extract(fields[14], '^\d{4}-\d\d-\d\dT\d\d:\d\d.*') AS TIMESTAMPTZ) AS ts,
           TRY_CAST(regexp_extract(fields[15], '^\d{4}-\d\d-\d\dT\d\d:\d\d.*') AS TIMESTAMPTZ) AS ingested_at
    FROM $csv_fields
    WHERE len(fields) = 15
)
SELECT * FROM typed WHERE COLUMNS(* EXCLUDE (impression_id)) IS NOT NULL
