-- Buyers and added spend per move between the September and December segments.
-- uses: monthly_rfm_backfill
WITH moves AS (
    SELECT
        coalesce(earlier.segment, 'Not Yet Buying') AS from_segment,
        later.segment AS to_segment,
        CAST(later.monetary AS DECIMAL(28, 2)) - CAST(coalesce(earlier.monetary, 0) AS DECIMAL(28, 2)) AS added
    FROM monthly_rfm_backfill AS later
    LEFT JOIN (SELECT * FROM monthly_rfm_backfill WHERE snapshot_date = DATE '2025-09-30') AS earlier
        USING (customer_id)
    WHERE later.snapshot_date = DATE '2025-12-31'
)
SELECT
    from_segment,
    to_segment,
    count(*) AS buyers,
    count(*) / sum(count(*)) OVER (PARTITION BY from_segment) AS share_of_from,
    CAST(sum(added) AS DOUBLE) AS spend_change
FROM moves
GROUP BY from_segment, to_segment
