-- Customers and their share per segment.
-- uses: churn_features
SELECT segment, count(*) AS customers, count(*) / (SELECT count(*) FROM customers) AS share
FROM churn_features
GROUP BY segment
