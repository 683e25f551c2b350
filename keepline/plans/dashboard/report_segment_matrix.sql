-- Size, mean spend and mean churn probability per selection and segment.
-- uses: sliced_customers
SELECT
    slicer_id,
    segment,
    count(*) AS customers,
    CAST(sum(spend) AS DOUBLE) / count(*) AS avg_monetary,
    CAST(sum(risk) AS DOUBLE) / count(risk) AS avg_churn_probability
FROM sliced_customers
WHERE in_tier
GROUP BY slicer_id, segment
