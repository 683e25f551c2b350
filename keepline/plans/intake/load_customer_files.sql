-- The status and typed values of every line of the customer exports.
-- uses: export_records
WITH texts AS (
    SELECT
        file_name,
        line_no,
        has_shape,
        list_has_all(
            names,
            ['customer_id', 'signup_date', 'age', 'gender', 'region', 'acquisition_channel']
        ) AS has_columns,
        nullif(fields[list_position(names, 'customer_id')], '') AS customer_id,
        nullif(fields[list_position(names, 'signup_date')], '') AS signup_date,
        nullif(fields[list_position(names, 'age')], '') AS age,
        nullif(fields[list_position(names, 'gender')], '') AS gender,
        nullif(fields[list_position(names, 'region')], '') AS region,
        nullif(fields[list_position(names, 'acquisition_channel')], '') AS acquisition_channel
    FROM export_records
    WHERE feed = 'customers'
),
checked AS (
    SELECT
        *,
        CASE
            WHEN has_columns IS NOT TRUE THEN 'bad_header'
            WHEN NOT has_shape THEN 'bad_shape'
            WHEN NOT regexp_full_match(signup_date, '\d{4}-\d\d-\d\d') THEN 'bad_value'
            WHEN signup_date IS NOT NULL AND coalesce(year(try_cast(signup_date AS DATE)), 0) < 1 THEN 'bad_value'
            WHEN NOT regexp_full_match(age, '-?\d{1,9}') THEN 'bad_value'
            WHEN customer_id IS NULL THEN 'no_key'
            ELSE 'ok'
        END AS verdict
    FROM texts
),
keyed AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY verdict, customer_id ORDER BY file_name, line_no) AS occurrence,
        CASE WHEN verdict = 'ok' AND occurrence > 1 THEN 'repeated_key' ELSE verdict END AS status
    FROM checked
)
SELECT
    file_name,
    line_no,
    status,
    CASE WHEN status = 'ok' THEN customer_id END AS customer_id,
    CASE WHEN status = 'ok' THEN try_cast(signup_date AS DATE) END AS signup_date,
    CASE WHEN status = 'ok' THEN try_cast(age AS INT) END AS age,
    CASE WHEN status = 'ok' THEN gender END AS gender,
    CASE WHEN status = 'ok' THEN region END AS region,
    CASE WHEN status = 'ok' THEN acquisition_channel END AS acquisition_channel
FROM keyed
