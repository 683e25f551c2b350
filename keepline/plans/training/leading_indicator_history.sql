-- Each customer's known figures and signals at nine month ends, and whether they then lapsed.
WITH members AS (
    SELECT last_day(make_date(2025, month, 1)) AS cutoff_date, customer_id, signup_date
    FROM customers, range(1, 10) AS months(month)
    WHERE signup_date <= cutoff_date
),
aged AS (
    SELECT
        *,
        CASE WHEN transaction_date <= cutoff_date AND CAST(ingested_at AS DATE) <= cutoff_date
            THEN cutoff_date - transaction_date END AS age
    FROM members
    LEFT JOIN purchases USING (customer_id)
),
figures AS (
    SELECT
        cutoff_date,
        customer_id,
        cutoff_date - signup_date AS tenure_days,
        coalesce(min(age), cutoff_date - signup_date) AS recency_days,
        count(transaction_id) FILTER (age >= 0) AS frequency,
        CAST(coalesce(sum(amount) FILTER (age >= 0), 0) AS DOUBLE) AS monetary,
        count(transaction_id) FILTER (age < 90) - count(transaction_id) FILTER (age BETWEEN 90 AND 179)
            AS frequency_trend,
        CAST(
            coalesce(sum(amount) FILTER (age < 90), 0) - coalesce(sum(amount) FILTER (age BETWEEN 90 AND 179), 0)
            AS DOUBLE
        ) AS spend_trend,
        if(count(*) FILTER (transaction_date - cutoff_date BETWEEN 1 AND 90) = 0, 1, 0) AS lapsed
    FROM aged
    GROUP BY cutoff_date, customer_id, signup_date
),
readings AS (
    SELECT
        cutoff_date, customer_id, as_of AS signals_as_of,
        support_tickets_last_90d, app_logins_last_30d, email_open_rate, avg_support_csat
    FROM members
    JOIN engagement_history USING (customer_id)
    WHERE as_of <= cutoff_date
    QUALIFY row_number() OVER (PARTITION BY cutoff_date, customer_id ORDER BY as_of DESC, reading_id DESC) = 1
)
SELECT * EXCLUDE (lapsed), lapsed FROM figures LEFT JOIN readings USING (cutoff_date, customer_id)
