-- The days from each of a buyer's purchase days to the next one, or else to the snapshot.
SELECT
    customer_id,
    lag(transaction_date) OVER history IS NULL AS after_first_purchase,
    lead(transaction_date) OVER history IS NOT NULL AS has_ended,
    CAST(lead(transaction_date, 1, DATE '2025-12-31') OVER history - transaction_date AS INT) AS days
FROM (SELECT DISTINCT customer_id, transaction_date FROM purchases)
WHERE customer_id IS NOT NULL AND transaction_date <= DATE '2025-12-31'
WINDOW history AS (PARTITION BY customer_id ORDER BY transaction_date)
