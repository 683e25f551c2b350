-- The range and mean of the measure behind each score.
-- uses: rfm_segments
SELECT
    dimension,
    score,
    count(*) AS buyers,
    min(value) AS min_value,
    max(value) AS max_value,
    CAST(sum(CAST(value AS DECIMAL(28, 2))) AS DOUBLE) / count(*) AS mean_value
FROM (
    SELECT 'recency' AS dimension, r_score AS score, CAST(recency_days AS DOUBLE) AS value FROM rfm_segments
    UNION ALL SELECT 'frequency', f_score, frequency FROM rfm_segments
    UNION ALL SELECT 'monetary', m_score, monetary FROM rfm_segments
)
GROUP BY dimension, score
