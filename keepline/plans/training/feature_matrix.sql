-- The model inputs as doubles, with the label.
-- uses: churn_features, encode_categories
SELECT
    customer_id,
    CAST(age AS DOUBLE) AS age,
    CAST(tenure_days AS DOUBLE) AS tenure_days,
    CAST(frequency AS DOUBLE) AS frequency,
    CAST(monetary AS DOUBLE) AS monetary,
    CAST(avg_order_value AS DOUBLE) AS avg_order_value,
    CAST(f_score AS DOUBLE) AS f_score,
    CAST(m_score AS DOUBLE) AS m_score,
    CAST(support_tickets_last_90d AS DOUBLE) AS support_tickets_last_90d,
    CAST(app_logins_last_30d AS DOUBLE) AS app_logins_last_30d,
    CAST(email_open_rate AS DOUBLE) AS email_open_rate,
    CAST(avg_support_csat AS DOUBLE) AS avg_support_csat,
    CAST(gender_enc AS DOUBLE) AS gender_enc,
    CAST(region_enc AS DOUBLE) AS region_enc,
    CAST(acquisition_channel_enc AS DOUBLE) AS acquisition_channel_enc,
    churned
FROM churn_features
JOIN encode_categories USING (customer_id)
