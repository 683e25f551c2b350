-- The purchases whose buyer's last score before that day was High.
-- uses: tiered_scores
SELECT transaction_id, purchases.customer_id, transaction_date, amount, scored_on, churn_probability
FROM purchases
ASOF LEFT JOIN (SELECT * FROM tiered_scores WHERE model = 'boosted_trees') AS scores
    ON purchases.customer_id = scores.customer_id AND transaction_date > scored_on
WHERE risk_tier = 'High'
