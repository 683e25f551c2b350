-- Size, mean spend and churn risk per segment, to two places.
-- uses: exact_mart
SELECT
    segment,
    count(*) AS customers,
    round_even(CAST(sum(spend) AS DOUBLE) / count(*) * 100, 0) / 100 AS avg_monetary,
    round_even(CAST(sum(risk) AS DOUBLE) / count(risk) * 100, 0) / 100 AS avg_churn_probability,
    count(*) FILTER (is_high) AS high_risk_count
FROM exact_mart
GROUP BY segment
