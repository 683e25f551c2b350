-- Measures for every subset of the four slicer columns.
-- uses: exact_mart
SELECT
    CAST(grouping(segment, region, acquisition_channel, risk_tier) AS INT) AS rolled_up,
    segment, region, acquisition_channel, risk_tier,
    count(*) AS customers,
    count(*) FILTER (churned = 1) AS churned_customers,
    count(*) FILTER (is_high) AS high_risk_customers,
    CAST(sum(spend) AS DOUBLE) AS revenue,
    CAST(coalesce(sum(spend) FILTER (is_high), 0) AS DOUBLE) AS revenue_at_risk,
    CAST(sum(risk) AS DOUBLE) / count(risk) AS avg_churn_probability
FROM exact_mart
GROUP BY CUBE (segment, region, acquisition_channel, risk_tier)
HAVING count(*) > 0
