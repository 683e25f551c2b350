-- Customers and colour per risk tier.
-- uses: customer_mart
SELECT
    risk_tier,
    count(*) AS customers,
    CASE risk_tier WHEN 'High' THEN 'Red' WHEN 'Medium' THEN 'Amber' WHEN 'Low' THEN 'Green' END AS color
FROM customer_mart
GROUP BY risk_tier
