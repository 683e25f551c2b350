-- The status and typed values of every line of the engagement exports.
-- uses: export_records
WITH texts AS (
    SELECT
        file_name,
        line_no,
        has_shape,
        list_has_all(
            names,
            ['customer_id', 'support_tickets_last_90d', 'app_logins_last_30d', 'email_open_rate', 'avg_support_csat']
        ) AS has_columns,
        nullif(fields[list_position(names, 'customer_id')], '') AS customer_id,
        nullif(fields[list_position(names, 'support_tickets_last_90d')], '') AS support_tickets_last_90d,
        nullif(fields[list_position(names, 'app_logins_last_30d')], '') AS app_logins_last_30d,
        nullif(fields[list_position(names, 'email_open_rate')], '') AS email_open_rate,
        nullif(fields[list_position(names, 'avg_support_csat')], '') AS avg_support_csat
    FROM export_records
    WHERE feed = 'engagement'
),
checked AS (
    SELECT
        *,
        CASE
            WHEN has_columns IS NOT TRUE THEN 'bad_header'
            WHEN NOT has_shape THEN 'bad_shape'
            WHEN NOT regexp_full_match(support_tickets_last_90d, '-?\d{1,9}') THEN 'bad_value'
            WHEN NOT regexp_full_match(app_logins_last_30d, '-?\d{1,9}') THEN 'bad_value'
            WHEN NOT regexp_full_match(email_open_rate, '-?\d{1,9}(\.\d+)?') THEN 'bad_value'
            WHEN NOT regexp_full_match(avg_support_csat, '-?\d{1,9}(\.\d+)?') THEN 'bad_value'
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
    CASE WHEN status = 'ok' THEN try_cast(support_tickets_last_90d AS INT) END AS support_tickets_last_90d,
    CASE WHEN status = 'ok' THEN try_cast(app_logins_last_30d AS INT) END AS app_logins_last_30d,
    CASE WHEN status = 'ok' THEN try_cast(email_open_rate AS DOUBLE) END AS email_open_rate,
    CASE WHEN status = 'ok' THEN try_cast(avg_support_csat AS DOUBLE) END AS avg_support_csat
FROM keyed
