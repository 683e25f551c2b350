-- Each model's latest probability for each open account, with its label and slices.
-- uses: churn_features
SELECT model, customer_id, probability, churned, segment, region, acquisition_channel
FROM model_scores
JOIN churn_features USING (customer_id)
QUALIFY row_number() OVER (PARTITION BY model, customer_id ORDER BY scored_on DESC) = 1
