-- Predicted against observed churn per model and probability band.
-- uses: scored_cases
SELECT
    model,
    CAST(least(floor(probability * 10), 9) AS INT) AS band,
    count(*) AS customers,
    avg(probability) AS mean_probability,
    sum(churned) / count(*) AS churn_rate,
    avg(pow(probability - churned, 2)) AS brier
FROM scored_cases
GROUP BY model, band
