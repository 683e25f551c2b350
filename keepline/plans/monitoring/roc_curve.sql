-- Each model's ROC curve, without the points that lie halfway between their neighbours.
-- uses: scored_cases
WITH thresholds AS (
    SELECT DISTINCT
        model,
        probability AS threshold,
        CAST(sum(churned) OVER falling AS BIGINT) AS tp,
        CAST(sum(1 - churned) OVER falling AS BIGINT) AS fp
    FROM scored_cases
    WINDOW falling AS (PARTITION BY model ORDER BY probability DESC)
),
points AS (
    SELECT *
    FROM thresholds
    WINDOW falling AS (PARTITION BY model ORDER BY threshold DESC)
    QUALIFY (
        lag(tp) OVER falling + lead(tp) OVER falling = 2 * tp
        AND lag(fp) OVER falling + lead(fp) OVER falling = 2 * fp
    ) IS NOT TRUE
    UNION ALL
    SELECT DISTINCT model, NULL, 0, 0 FROM thresholds
)
SELECT
    model,
    row_number() OVER (PARTITION BY model ORDER BY threshold DESC NULLS FIRST) - 1 AS point_no,
    threshold,
    tp,
    fp,
    tp / nullif(max(tp) OVER (PARTITION BY model), 0) AS tpr,
    fp / nullif(max(fp) OVER (PARTITION BY model), 0) AS fpr
FROM points
