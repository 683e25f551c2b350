-- What each cut-off from 1% to 99% would flag and catch.
-- uses: exact_mart
SELECT
    CAST(pct AS INT) AS cutoff_pct,
    count(customer_id) AS flagged,
    count(*) FILTER (churned = 1) AS flagged_churners,
    CAST(coalesce(sum(spend), 0) AS DOUBLE) AS flagged_revenue,
    flagged_churners / greatest(flagged, 1) AS precision,
    flagged_churners / greatest((SELECT count(risk) FROM exact_mart WHERE churned = 1), 1) AS recall
FROM range(1, 100) AS cutoffs(pct)
LEFT JOIN exact_mart ON churn_probability >= pct / 100
GROUP BY pct
