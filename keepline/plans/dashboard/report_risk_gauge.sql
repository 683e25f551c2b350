-- Mean churn probability against its target, per selection.
-- uses: sliced_customers
SELECT
    slicer_id,
    count(risk) AS scored_customers,
    CAST(sum(risk) AS DOUBLE) / count(risk) AS avg_churn_probability,
    CAST(0.5 AS DOUBLE) AS target,
    avg_churn_probability - target AS gap
FROM saved_slicers
LEFT JOIN (SELECT * FROM sliced_customers WHERE in_tier) USING (slicer_id)
GROUP BY slicer_id
