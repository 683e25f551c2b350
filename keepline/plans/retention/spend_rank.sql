-- Customers ranked by spend, with running totals.
-- uses: churn_features
SELECT
    customer_id,
    monetary,
    row_number() OVER rising AS spend_rank,
    row_number() OVER rising / count(*) OVER () AS customer_share,
    CAST(sum(spend) OVER rising AS DOUBLE) AS running_spend,
    running_spend / nullif(CAST(sum(spend) OVER () AS DOUBLE), 0) AS spend_share
FROM (SELECT customer_id, monetary, CAST(monetary AS DECIMAL(28, 2)) AS spend FROM churn_features)
WINDOW rising AS (ORDER BY spend, customer_id)
