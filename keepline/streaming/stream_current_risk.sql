-- Each account's latest and previous risk tier.
-- uses: tiered_scores
SELECT
    customer_id,
    scored_on,
    churn_probability,
    risk_tier,
    lead(risk_tier) OVER newest_first AS previous_tier,
    risk_tier = 'High' AND previous_tier IS DISTINCT FROM 'High' AS newly_high
FROM tiered_scores
WHERE model = 'boosted_trees'
WINDOW newest_first AS (PARTITION BY customer_id ORDER BY scored_on DESC)
QUALIFY row_number() OVER newest_first = 1
