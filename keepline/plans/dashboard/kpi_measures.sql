-- The seven headline figures.
-- uses: exact_mart
SELECT
    count(*) AS total_customers,
    count(*) FILTER (is_high) AS high_risk_customers,
    sum(churned) / count(*) AS churn_rate,
    CAST(sum(risk) AS DOUBLE) / count(risk) AS avg_churn_probability,
    CAST(coalesce(sum(spend) FILTER (is_high), 0) AS DOUBLE) AS revenue_at_risk,
    count(*) FILTER (is_high AND is_valuable) / nullif(high_risk_customers, 0) AS high_value_at_risk,
    CAST(sum(spend) AS DOUBLE) / count(*) AS avg_lifetime_value
FROM exact_mart
