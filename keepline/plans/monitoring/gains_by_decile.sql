-- Churners reached in each tenth of each model's ranking.
-- uses: scored_cases
WITH ranked AS (
    SELECT
        *,
        row_number() OVER (own ORDER BY probability DESC, customer_id) - 1 AS ahead,
        count(*) OVER own AS all_cases,
        nullif(sum(churned) OVER own, 0) AS all_churners,
        CAST(greatest(1, ceil(10 * ahead / greatest(all_cases - 1, 1))) AS INT) AS decile
    FROM scored_cases
    WINDOW own AS (PARTITION BY model)
)
SELECT
    model,
    decile,
    count(*) AS customers,
    count(*) FILTER (churned = 1) AS churners,
    (churners / count(*)) / (all_churners / all_cases) AS lift,
    sum(churners) OVER (PARTITION BY model ORDER BY decile) / all_churners AS captured
FROM ranked
GROUP BY model, decile, all_cases, all_churners
