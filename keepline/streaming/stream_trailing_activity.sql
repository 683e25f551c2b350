-- Purchases and spend per buyer in 90-day windows that end every 30 days.
SELECT
    customer_id,
    window_end,
    count(transaction_id) AS frequency,
    CAST(coalesce(sum(amount), 0) AS DOUBLE) AS monetary
FROM (SELECT *, transaction_date + CAST(unnest(range(90)) AS INT) AS window_end FROM purchases)
WHERE customer_id IS NOT NULL AND (window_end - DATE '2025-12-31') % 30 = 0
GROUP BY customer_id, window_end
