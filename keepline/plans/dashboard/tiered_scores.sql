-- Each logged score once, with its published probability and risk tier.
SELECT DISTINCT
    customer_id,
    model,
    scored_on,
    probability,
    round_even(probability * 10000, 0) / 10000 AS churn_probability,
    CASE WHEN churn_probability < 0.33 THEN 'Low' WHEN churn_probability < 0.66 THEN 'Medium' ELSE 'High' END
        AS risk_tier
FROM model_scores
