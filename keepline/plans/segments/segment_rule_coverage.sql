-- The combinations of scores, and the buyers, that each rule matches and wins.
-- uses: rfm_segments, rule_matches
SELECT
    rule_id,
    rules.rule_set,
    rules.segment,
    CAST(count(DISTINCT rfm_score) AS INT) AS cells_matched,
    CAST(count(DISTINCT rfm_score) FILTER (wins) AS INT) AS cells_won,
    count(customer_id) AS buyers_matched,
    count(customer_id) FILTER (wins) AS buyers_won,
    cells_won = 0 AS unreachable
FROM segment_rules AS rules
LEFT JOIN rule_matches USING (rule_id)
LEFT JOIN rfm_segments USING (rfm_score)
GROUP BY rule_id, rules.rule_set, rules.segment
