-- The reporting table: one wide row per customer.
-- uses: churn_features, tiered_scores
WITH latest AS (
    SELECT *
    FROM tiered_scores
    WHERE model = 'boosted_trees'
    QUALIFY scored_on = max(scored_on) OVER (PARTITION BY customer_id)
),
placed AS (
    SELECT
        *,
        ceil(4 * (row_number() OVER (ORDER BY monetary, customer_id) - 1) / greatest(count(*) OVER () - 1, 1))
            AS quartile
    FROM churn_features
)
SELECT
    customer_id, signup_date, age, gender, region, acquisition_channel, tenure_days,
    round_even(tenure_days / 30 * 10, 0) / 10 AS tenure_months,
    recency_days, frequency, monetary, avg_order_value, rfm_total, segment,
    ['Bronze', 'Silver', 'Gold', 'Platinum'][CAST(greatest(quartile, 1) AS INT)] AS customer_value_tier,
    support_tickets_last_90d, app_logins_last_30d, email_open_rate, avg_support_csat,
    churn_probability,
    risk_tier,
    CASE risk_tier
        WHEN 'High' THEN if(
            segment IN ('Champions', 'Loyal Customers'),
            'Priority win-back: personal outreach + loyalty offer',
            'Send targeted discount / re-engagement email'
        )
        WHEN 'Medium' THEN 'Monitor + include in nurture campaign'
        WHEN 'Low' THEN if(
            segment = 'Champions', 'Upsell / referral program invite', 'Standard engagement / newsletter'
        )
    END AS recommended_action,
    churned
FROM placed
LEFT JOIN latest USING (customer_id)
