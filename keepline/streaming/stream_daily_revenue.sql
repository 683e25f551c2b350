-- Revenue per day and category from the rows that came within 7 days, repeats counted once.
WITH on_time AS (
    SELECT * EXCLUDE (ingested_at) FROM purchases WHERE CAST(ingested_at AS DATE) <= transaction_date + 7
)
SELECT
    transaction_date,
    category,
    count(*) AS purchases,
    CAST(coalesce(sum(amount), 0) AS DOUBLE) AS revenue,
    count(*) FILTER (discount_used = 1) AS discounted
FROM (
    SELECT DISTINCT * FROM on_time WHERE transaction_id IS NOT NULL
    UNION ALL
    SELECT * FROM on_time WHERE transaction_id IS NULL
)
GROUP BY transaction_date, category
