-- Every silence of more than 90 days, and the purchase that ended it.
SELECT
    customer_id,
    transaction_date AS last_purchase_date,
    transaction_date + 91 AS lapsed_on,
    lead(transaction_date) OVER (PARTITION BY customer_id ORDER BY transaction_date) AS returned_on
FROM (SELECT DISTINCT customer_id, transaction_date FROM purchases)
WHERE customer_id IS NOT NULL AND transaction_date <= DATE '2025-12-31'
QUALIFY lapsed_on <= DATE '2025-12-31' AND (returned_on IS NULL OR returned_on > lapsed_on)
