-- The customers behind each saved selection.
-- uses: sliced_customers
SELECT slicer_id, customer_id, segment, region, acquisition_channel, risk_tier, monetary, churn_probability
FROM sliced_customers
WHERE in_tier
