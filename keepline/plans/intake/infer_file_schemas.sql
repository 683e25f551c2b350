-- The narrowest type that fits all values of each column of each export.
-- uses: export_records
WITH header_fields AS (
    SELECT file_name, generate_subscripts(fields, 1) AS position, unnest(fields) AS column_name
    FROM export_fields
    WHERE line_no = 1
),
cells AS (
    SELECT file_name, generate_subscripts(fields, 1) AS position, unnest(fields) AS value
    FROM export_records
    WHERE has_shape
),
fits AS (
    SELECT
        file_name,
        position,
        bool_and(regexp_full_match(value, '-?\d{1,18}')) AS all_whole,
        bool_and(regexp_full_match(value, '-?\d+(\.\d+)?')) AS all_numbers,
        bool_and(coalesce(year(try_cast(value[:10] AS DATE)), 0) > 0) AS all_real_days,
        bool_and(regexp_full_match(value, '\d{4}-\d\d-\d\d')) AS all_dates,
        bool_and(regexp_full_match(value, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')) AS all_moments
    FROM cells
    WHERE value <> ''
    GROUP BY file_name, position
)
SELECT
    file_name,
    CAST(position AS INT) AS position,
    column_name,
    CASE
        WHEN all_whole THEN 'bigint'
        WHEN all_numbers THEN 'double'
        WHEN all_real_days AND all_dates THEN 'date'
        WHEN all_real_days AND all_moments THEN 'timestamp'
        ELSE 'string'
    END AS inferred_type,
    count(*) FILTER (value <> '') AS filled,
    count(*) FILTER (value = '') AS blank
FROM header_fields
LEFT JOIN fits USING (file_name, position)
LEFT JOIN cells USING (file_name, position)
GROUP BY ALL
