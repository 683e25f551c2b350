-- Every numeric column among churned and retained customers.
-- uses: churn_features
WITH numbers AS (
    SELECT CAST(
        COLUMNS(* EXCLUDE (customer_id, signup_date, gender, region, acquisition_channel, rfm_score, segment))
        AS DOUBLE
    )
    FROM churn_features
)
SELECT
    feature,
    feature NOT IN ('recency_days', 'r_score', 'rfm_total') AS is_model_input,
    count(value) AS filled,
    count(*) - count(value) AS missing,
    avg(value) FILTER (churned = 1) AS mean_churned,
    avg(value) FILTER (churned = 0) AS mean_retained,
    CASE WHEN isfinite(corr(value, churned)) THEN corr(value, churned) END AS correlation
FROM numbers UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (churned))))
GROUP BY feature
