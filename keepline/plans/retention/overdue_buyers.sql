-- Buyers with at least five purchase days whose open silence is their longest, but at most 90 days.
-- uses: purchase_silences
SELECT
    customer_id,
    count(*) + 1 AS purchase_days,
    avg(earlier.days) AS usual_gap_days,
    max(earlier.days) AS longest_gap_days,
    latest.days AS recency_days,
    DATE '2025-12-31' - latest.days + 91 AS lapses_on
FROM purchase_silences AS latest
JOIN purchase_silences AS earlier USING (customer_id)
WHERE earlier.has_ended AND NOT latest.has_ended AND latest.days <= 90
GROUP BY customer_id, latest.days
HAVING purchase_days >= 5 AND latest.days > longest_gap_days
