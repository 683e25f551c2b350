-- Scores and segment of every buyer with a dated purchase.
-- uses: score_cells
WITH totals AS (
    SELECT
        customer_id,
        DATE '2025-12-31' - max(transaction_date) AS recency_days,
        count(transaction_id) AS frequency,
        coalesce(sum(amount), 0) AS spend
    FROM purchases
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
    HAVING count(transaction_date) > 0
),
ranked AS (
    SELECT
        *,
        greatest(count(*) OVER () - 1, 1) AS steps,
        rank() OVER (ORDER BY recency_days) - 1 AS fresher,
        row_number() OVER (ORDER BY frequency, customer_id) - 1 AS rarer,
        row_number() OVER (ORDER BY spend, customer_id) - 1 AS smaller
    FROM totals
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
    customer_id,
    CAST(recency_days AS INT) AS recency_days,
    frequency,
    CAST(spend AS DOUBLE) AS monetary,
    round_even(CAST(spend AS DOUBLE) / nullif(frequency, 0) * 100, 0) / 100 AS avg_order_value,
    r_score,
    f_score,
    m_score,
    rfm_score,
    r_score + f_score + m_score AS rfm_total,
    segment
FROM scored
JOIN score_cells USING (r_score, f_score, m_score)
