-- The rows of each input that fail each check.
WITH customer_checks AS (
    SELECT
        count(*) AS total_rows,
        count(*) FILTER (signup_date IS NULL) AS null_signup_date,
        count(*) FILTER (signup_date > DATE '2025-12-31') AS future_signup,
        count(*) FILTER (age < 18 OR age > 75) AS age_out_of_range,
        (SELECT count(*) FROM customers ANTI JOIN purchases USING (customer_id)) AS no_purchase,
        (SELECT count(*) FROM customers ANTI JOIN engagement USING (customer_id)) AS no_engagement
    FROM customers
),
purchase_checks AS (
    SELECT
        count(*) AS total_rows,
        count(*) - count(transaction_id) AS null_transaction_id,
        count(*) - count(purchases.customer_id) AS null_customer_id,
        count(*) - count(transaction_date) AS null_transaction_date,
        count(*) - count(amount) AS null_amount,
        count(*) FILTER (amount < 0) AS negative_amount,
        count(*) FILTER (transaction_date > DATE '2025-12-31') AS future_date,
        count(*) FILTER (transaction_date < signup_date) AS before_signup,
        count(purchases.customer_id) - count(customers.customer_id) AS unknown_customer,
        count(transaction_id) - count(DISTINCT transaction_id) AS repeated_transaction_id
    FROM purchases
    LEFT JOIN customers ON purchases.customer_id = customers.customer_id
),
engagement_checks AS (
    SELECT
        count(*) AS total_rows,
        (SELECT count(*) FROM engagement ANTI JOIN customers USING (customer_id)) AS unknown_customer,
        count(*) FILTER (
            support_tickets_last_90d IS NULL OR app_logins_last_30d IS NULL
            OR email_open_rate IS NULL OR avg_support_csat IS NULL
        ) AS null_signal,
        count(*) FILTER (
            support_tickets_last_90d < 0 OR app_logins_last_30d < 0
            OR email_open_rate NOT BETWEEN 0 AND 1 OR avg_support_csat NOT BETWEEN 1 AND 5
        ) AS out_of_range
    FROM engagement
),
wide AS (
    SELECT 'customers' AS table_name, * FROM customer_checks
    UNION ALL BY NAME SELECT 'purchases' AS table_name, * FROM purchase_checks
    UNION ALL BY NAME SELECT 'engagement' AS table_name, * FROM engagement_checks
)
SELECT table_name, check_name, failing_rows, total_rows
FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (table_name, total_rows)) INTO NAME check_name VALUE failing_rows)
