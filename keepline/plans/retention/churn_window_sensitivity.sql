-- Each segment's churn under five lengths of the churn window.
-- uses: churn_features
WITH trials AS (
    SELECT segment, recency_days, tenure_days, monetary, unnest([30, 60, 90, 180, 365]) AS window_days
    FROM churn_features
)
SELECT
    window_days,
    segment,
    count(*) AS customers,
    count(*) FILTER (is_churned) AS churned,
    churned / count(*) AS churn_rate,
    CAST(coalesce(sum(CAST(monetary AS DECIMAL(28, 2))) FILTER (is_churned), 0) AS DOUBLE) AS churned_revenue
FROM (SELECT *, recency_days > window_days AND tenure_days > window_days AS is_churned FROM trials)
GROUP BY window_days, segment
