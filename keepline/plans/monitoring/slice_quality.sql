-- Unrounded metrics per model, overall and per slice. ROC-AUC comes from the churners' rank sum.
-- uses: scored_cases
WITH slices AS (
    SELECT
        model,
        probability,
        churned,
        unnest(['all', 'segment', 'region', 'acquisition_channel']) AS dimension,
        unnest([NULL, segment, region, acquisition_channel]) AS slice_value
    FROM scored_cases
),
ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS middle_rank
    FROM slices
    WINDOW rising AS (PARTITION BY model, dimension, slice_value ORDER BY probability)
)
SELECT
    model,
    dimension,
    slice_value,
    count(*) AS cases,
    count(*) FILTER (churned = 1) AS churners,
    count(*) FILTER (churned = 1 AND probability > 0.5) AS tp,
    count(*) FILTER (churned = 0 AND probability > 0.5) AS fp,
    count(*) FILTER (churned = 1 AND probability <= 0.5) AS fn,
    count(*) FILTER (churned = 0 AND probability <= 0.5) AS tn,
    (tp + tn) / cases AS accuracy,
    tp / greatest(tp + fp, 1) AS precision,
    tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_score,
    (sum(middle_rank * churned) - churners * (churners + 1) / 2) / nullif(churners * (cases - churners), 0)
        AS roc_auc
FROM ranked
GROUP BY model, dimension, slice_value
