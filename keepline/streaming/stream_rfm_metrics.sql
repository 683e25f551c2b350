-- Every buyer's figures once all purchases have arrived.
SELECT
    customer_id,
    max(transaction_date) AS last_purchase_date,
    CAST(DATE '2025-12-31' - last_purchase_date AS INT) AS recency_days,
    count(transaction_id) AS frequency,
    CAST(coalesce(sum(amount), 0) AS DOUBLE) AS monetary,
    round_even(monetary / nullif(frequency, 0) * 100, 0) / 100 AS avg_order_value
FROM purchases
WHERE customer_id IS NOT NULL
GROUP BY customer_id
