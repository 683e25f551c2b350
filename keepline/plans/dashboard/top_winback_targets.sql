-- The 50 High customers with the most spend in each region.
-- uses: customer_mart
SELECT
    customer_id,
    region,
    CAST(row_number() OVER (PARTITION BY region ORDER BY monetary DESC, customer_id) AS INT) AS position,
    segment, monetary, churn_probability, recommended_action
FROM customer_mart
WHERE risk_tier = 'High'
QUALIFY position <= 50
