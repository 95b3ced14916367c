-- The records of the caller's `csv_lines`, each with a list of its fields. An empty field is null.
SELECT *, list_transform(
    regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
    lambda field: nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
) AS fields
FROM csv_lines
WHERE line_no > 1
