-- Every rule with each combination of scores that it matches, and whether it wins there.
-- uses: score_cells
SELECT
    rule_set,
    rule_id,
    segment_rules.segment,
    rfm_score,
    row_number() OVER (PARTITION BY rule_set, rfm_score ORDER BY priority, rule_id) = 1 AS wins
FROM segment_rules
JOIN score_cells
    ON r_score BETWEEN coalesce(r_min, 1) AND coalesce(r_max, 5)
    AND f_score BETWEEN coalesce(f_min, 1) AND coalesce(f_max, 5)
    AND m_score BETWEEN coalesce(m_min, 1) AND coalesce(m_max, 5)
