-- The Kaplan-Meier share of buyers who are back within each number of days.
-- uses: purchase_silences
SELECT
    *,
    1 - product(1 - returned / still_away) OVER (PARTITION BY after_first_purchase ORDER BY days) AS returned_share
FROM (
    SELECT DISTINCT
        after_first_purchase,
        days,
        count(*) OVER (PARTITION BY after_first_purchase ORDER BY days DESC) AS still_away,
        count(*) FILTER (has_ended) OVER (PARTITION BY after_first_purchase, days) AS returned
    FROM purchase_silences
)
WHERE returned > 0
