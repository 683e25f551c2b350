-- Purchases, buyers, revenue and discounts per segment and category.
-- uses: rfm_segments
SELECT
    segment,
    category,
    count(*) AS purchases,
    count(DISTINCT customer_id) AS buyers,
    CAST(coalesce(sum(amount), 0) AS DOUBLE) AS revenue,
    revenue / nullif(CAST(sum(sum(amount)) OVER (PARTITION BY segment) AS DOUBLE), 0) AS revenue_share,
    count(*) FILTER (discount_used = 1) / nullif(count(discount_used), 0) AS discount_rate
FROM purchases
JOIN rfm_segments USING (customer_id)
GROUP BY segment, category
