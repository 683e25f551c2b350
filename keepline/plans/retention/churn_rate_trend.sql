-- The churn label at each of 24 month ends, and how it changed since the one before.
WITH states AS (
    SELECT
        snapshot_date,
        customer_id,
        snapshot_date - signup_date > 90 AND NOT EXISTS (
            SELECT 1
            FROM purchases
            WHERE purchases.customer_id = customers.customer_id
                AND transaction_date BETWEEN snapshot_date - 90 AND snapshot_date
        ) AS is_churned
    FROM (SELECT last_day(DATE '2023-12-01' + to_months(CAST(n AS INT))) AS snapshot_date FROM range(25) AS months(n))
    LEFT JOIN customers ON signup_date <= snapshot_date
),
changes AS (
    SELECT *, lag(is_churned, 1, FALSE) OVER (PARTITION BY customer_id ORDER BY snapshot_date) AS was_churned
    FROM states
)
SELECT
    snapshot_date,
    count(customer_id) AS customers,
    count(*) FILTER (is_churned) AS churned,
    count(*) FILTER (is_churned AND NOT was_churned) AS newly_churned,
    count(*) FILTER (was_churned AND NOT is_churned) AS won_back,
    churned / nullif(count(customer_id), 0) AS churn_rate
FROM changes
WHERE snapshot_date > DATE '2023-12-31'
GROUP BY snapshot_date
