-- Buyers per segment, largest first.
-- uses: rfm_segments
SELECT
    segment,
    count(*) AS buyers,
    CAST(row_number() OVER (ORDER BY count(*) DESC, segment) AS INT) AS position
FROM rfm_segments
GROUP BY segment
