-- Each buyer's segment under each rule set.
-- uses: rfm_segments, rule_matches
SELECT rule_set, customer_id, rfm_score, rule_id, coalesce(segment, 'Others') AS segment
FROM (
    SELECT unnest((SELECT list(DISTINCT rule_set) FROM segment_rules)) AS rule_set, customer_id, rfm_score
    FROM rfm_segments
)
LEFT JOIN (SELECT * FROM rule_matches WHERE wins) USING (rule_set, rfm_score)
