-- The status and typed values of every line of the purchase exports.
-- uses: export_records
WITH texts AS (
    SELECT
        file_name,
        line_no,
        has_shape,
        list_has_all(
            names,
            ['transaction_id', 'customer_id', 'transaction_date', 'amount']
        ) AS has_columns,
        nullif(fields[list_position(names, 'transaction_id')], '') AS transaction_id,
        nullif(fields[list_position(names, 'customer_id')], '') AS customer_id,
        nullif(fields[list_position(names, 'transaction_date')], '') AS transaction_date,
        nullif(fields[list_position(names, 'amount')], '') AS amount,
        nullif(fields[list_position(names, 'category')], '') AS category,
        nullif(fields[list_position(names, 'discount_used')], '') AS discount_used
    FROM export_records
    WHERE feed = 'purchases'
),
checked AS (
    SELECT
        *,
        CASE
            WHEN has_columns IS NOT TRUE THEN 'bad_header'
            WHEN NOT has_shape THEN 'bad_shape'
            WHEN NOT regexp_full_match(transaction_date, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                THEN 'bad_value'
            WHEN transaction_date IS NOT NULL AND coalesce(year(try_cast(transaction_date[:10] AS DATE)), 0) < 1
                THEN 'bad_value'
            WHEN NOT regexp_full_match(amount, '-?\d{1,16}(\.\d\d?)?') THEN 'bad_value'
            WHEN discount_used NOT IN ('0', '1') THEN 'bad_value'
            ELSE 'ok'
        END AS status
    FROM texts
)
SELECT
    file_name,
    line_no,
    status,
    CASE WHEN status = 'ok' THEN transaction_id END AS transaction_id,
    CASE WHEN status = 'ok' THEN customer_id END AS customer_id,
    CASE WHEN status = 'ok' THEN try_cast(transaction_date AS TIMESTAMP) END AS transaction_date,
    CASE WHEN status = 'ok' THEN try_cast(amount AS DECIMAL(18, 2)) END AS amount,
    CASE WHEN status = 'ok' THEN category END AS category,
    CASE WHEN status = 'ok' THEN try_cast(discount_used AS INT) END AS discount_used
FROM checked
