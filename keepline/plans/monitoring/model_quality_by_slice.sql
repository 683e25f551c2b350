-- Each model's quality per segment, region and channel.
-- uses: slice_quality
SELECT model, dimension, slice_value, cases, churners, precision, recall, roc_auc
FROM slice_quality
WHERE dimension <> 'all'
