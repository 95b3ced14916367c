WITH csv_lines AS (SELECT * FROM catalog_lines), typed AS (
    SELECT line_no, fields[1] AS item_id, fields[2] AS category, fields[3] AS brand,
           TRY_CAST(regexp_extract(fields[4], '^[+-]?\d+$') AS SMALLINT) AS price_tier,
           TRY_CAST(regexp_extract(fields[5], '^\d{4}-\d\d-\d\dT\d\d:\d\d.*') AS TIMESTAMPTZ) AS created_at
    FROM $csv_fields
    WHERE len(fields) = 5
)
SELECT * EXCLUDE (line_no) FROM typed
WHERE COLUMNS(*) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY line_no) = 1
