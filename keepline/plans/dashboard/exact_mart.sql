-- The reporting table with spend and probability as decimals, which add up exactly.
-- uses: customer_mart
SELECT
    *,
    CAST(monetary AS DECIMAL(28, 2)) AS spend,
    CAST(churn_probability AS DECIMAL(5, 4)) AS risk,
    risk_tier = 'High' AS is_high,
    customer_value_tier IN ('Gold', 'Platinum') AS is_valuable
FROM customer_mart
