-- The headline cards per selection; those about High customers ignore its risk tiers.
-- uses: sliced_customers
SELECT
    slicer_id,
    count(*) FILTER (in_tier) AS total_customers,
    count(*) FILTER (in_tier AND churned = 1) / nullif(total_customers, 0) AS churn_rate,
    count(*) FILTER (is_high) AS high_risk_customers,
    CAST(coalesce(sum(spend) FILTER (is_high), 0) AS DOUBLE) AS revenue_at_risk,
    count(*) FILTER (is_high AND is_valuable) / nullif(high_risk_customers, 0) AS high_value_at_risk
FROM saved_slicers
LEFT JOIN sliced_customers USING (slicer_id)
GROUP BY slicer_id
