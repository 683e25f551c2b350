-- What the accounts in each tier did in the 90 days after each finished run.
-- uses: tiered_scores
SELECT
    model,
    scored_on,
    risk_tier,
    count(DISTINCT scores.customer_id) AS customers,
    count(*) FILTER (purchases.customer_id IS NULL) AS lapsed,
    lapsed / count(DISTINCT scores.customer_id) AS lapse_rate,
    CAST(coalesce(sum(amount), 0) AS DOUBLE) AS later_spend
FROM tiered_scores AS scores
LEFT JOIN purchases
    ON purchases.customer_id = scores.customer_id AND transaction_date BETWEEN scored_on + 1 AND scored_on + 90
WHERE scored_on <= DATE '2025-10-02'
GROUP BY model, scored_on, risk_tier
