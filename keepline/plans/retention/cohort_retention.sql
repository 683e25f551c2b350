-- Buyers and spend of each sign-up month in every month since.
WITH members AS (
    SELECT customer_id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month
    FROM customers
    WHERE signup_date <= DATE '2025-12-31'
),
grid AS (
    SELECT *, unnest(generate_series(0, date_diff('month', cohort_month, DATE '2025-12-01'))) AS month_no
    FROM (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY cohort_month)
),
bought AS (
    SELECT cohort_month, date_diff('month', cohort_month, transaction_date) AS month_no, customer_id, amount
    FROM members
    JOIN purchases USING (customer_id)
)
SELECT
    cohort_month,
    CAST(month_no AS INT) AS month_no,
    cohort_size,
    count(DISTINCT customer_id) AS active_buyers,
    active_buyers / cohort_size AS retention,
    CAST(coalesce(sum(amount), 0) AS DOUBLE) AS revenue,
    CAST(sum(coalesce(sum(amount), 0)) OVER (PARTITION BY cohort_month ORDER BY month_no) AS DOUBLE) / cohort_size
        AS value_per_customer
FROM grid
LEFT JOIN bought USING (cohort_month, month_no)
GROUP BY cohort_month, month_no, cohort_size
