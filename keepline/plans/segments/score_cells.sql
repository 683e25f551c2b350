-- The standard segment of each of the 125 combinations of scores.
SELECT
    CAST(r AS INT) AS r_score,
    CAST(f AS INT) AS f_score,
    CAST(m AS INT) AS m_score,
    concat(r, f, m) AS rfm_score,
    CASE
        WHEN least(r, f, m) >= 4 THEN 'Champions'
        WHEN least(r, f, m) >= 3 THEN 'Loyal Customers'
        WHEN r >= 4 AND f <= 2 THEN 'New Customers'
        WHEN r >= 3 AND greatest(f, m) <= 2 THEN 'Promising'
        WHEN r = 3 AND f = 3 THEN 'Needs Attention'
        WHEN r <= 2 AND least(f, m) >= 3 THEN 'At Risk'
        WHEN greatest(r, f, m) <= 2 THEN 'Hibernating'
        WHEN r = 1 THEN 'Lost'
        ELSE 'Others'
    END AS segment
FROM (SELECT n // 25 + 1 AS r, n // 5 % 5 + 1 AS f, n % 5 + 1 AS m FROM range(125) AS cells(n))
