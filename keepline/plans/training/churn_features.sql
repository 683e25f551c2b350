-- Every customer with purchase scores, engagement signals, tenure and the churn label.
-- uses: rfm_segments
SELECT
    customer_id, signup_date, age, gender, region, acquisition_channel,
    coalesce(buyers.recency_days, tenure) AS recency_days,
    coalesce(frequency, 0) AS frequency,
    coalesce(monetary, 0) AS monetary,
    coalesce(avg_order_value, 0) AS avg_order_value,
    coalesce(r_score, 1) AS r_score,
    coalesce(f_score, 1) AS f_score,
    coalesce(m_score, 1) AS m_score,
    rfm_score,
    coalesce(rfm_total, 1) AS rfm_total,
    coalesce(segment, 'Hibernating') AS segment,
    support_tickets_last_90d, app_logins_last_30d, email_open_rate, avg_support_csat,
    tenure AS tenure_days,
    if(tenure > 90 AND coalesce(buyers.recency_days, tenure) > 90, 1, 0) AS churned
FROM (SELECT *, CAST(DATE '2025-12-31' - signup_date AS INT) AS tenure FROM customers)
LEFT JOIN rfm_segments AS buyers USING (customer_id)
LEFT JOIN engagement USING (customer_id)
