-- Every High customer, riskiest first.
-- uses: customer_mart
SELECT
    customer_id, segment, churn_probability, risk_tier, recommended_action,
    row_number() OVER (ORDER BY churn_probability DESC, customer_id) AS position
FROM customer_mart
WHERE risk_tier = 'High'
