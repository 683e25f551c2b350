-- Every buyer's scores and segment at each month end of 2025, from the purchases up to that day.
-- uses: score_cells
WITH totals AS (
    SELECT
        snapshot_date,
        customer_id,
        snapshot_date - max(transaction_date) AS recency_days,
        count(transaction_id) AS frequency,
        coalesce(sum(amount), 0) AS spend
    FROM (SELECT last_day(make_date(2025, n, 1)) AS snapshot_date FROM range(1, 13) AS months(n))
    JOIN purchases ON transaction_date <= snapshot_date
    WHERE customer_id IS NOT NULL
    GROUP BY snapshot_date, customer_id
),
ranked AS (
    SELECT
        *,
        greatest(count(*) OVER peers - 1, 1) AS steps,
        rank() OVER (peers ORDER BY recency_days) - 1 AS fresher,
        row_number() OVER (peers ORDER BY frequency, customer_id) - 1 AS rarer,
        row_number() OVER (peers ORDER BY spend, customer_id) - 1 AS smaller
    FROM totals
    WINDOW peers AS (PARTITION BY snapshot_date)
),
scored AS (
    SELECT
        *,
        CAST(6 - greatest(1, ceil(5 * fresher / steps)) AS INT) AS r_score,
        CAST(greatest(1, ceil(5 * rarer / steps)) AS INT) AS f_score,
        CAST(greatest(1, ceil(5 * smaller / steps)) AS INT) AS m_score
    FROM ranked
)
SELECT
    snapshot_date,
    customer_id,
    CAST(recency_days AS INT) AS recency_days,
    frequency,
    CAST(spend AS DOUBLE) AS monetary,
    rfm_score,
    segment
FROM scored
JOIN score_cells USING (r_score, f_score, m_score)
