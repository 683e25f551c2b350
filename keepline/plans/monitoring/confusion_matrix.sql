-- The winning model's cases by actual and predicted outcome.
-- uses: model_comparison
SELECT
    model,
    unnest(['Retained', 'Retained', 'Churned', 'Churned']) AS actual,
    unnest(['Retained', 'Churned', 'Retained', 'Churned']) AS predicted,
    unnest([tn, fp, fn, tp]) AS customers
FROM slice_quality
WHERE dimension = 'all' AND model = (SELECT model FROM model_comparison WHERE is_winner)
