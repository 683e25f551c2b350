-- The last delivered row of each transaction, and how often it was delivered.
SELECT
    transaction_id, customer_id, transaction_date, amount, category, discount_used, ingested_at,
    count(*) OVER (PARTITION BY transaction_id) AS deliveries
FROM purchases
WHERE transaction_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY ingested_at DESC, amount DESC NULLS LAST, transaction_date DESC NULLS LAST,
        customer_id DESC NULLS LAST, category DESC NULLS LAST, discount_used DESC NULLS LAST
) = 1
