-- The High customers of each saved selection, riskiest first.
-- uses: sliced_customers
SELECT
    slicer_id, customer_id, segment, churn_probability, risk_tier, recommended_action,
    row_number() OVER (PARTITION BY slicer_id ORDER BY churn_probability DESC, customer_id) AS position
FROM sliced_customers
WHERE in_tier AND is_high
