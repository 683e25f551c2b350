-- The customers of each saved selection by value tier and segment.
-- uses: sliced_customers
SELECT
    slicer_id,
    customer_value_tier,
    list_position(['Bronze', 'Silver', 'Gold', 'Platinum'], customer_value_tier) AS tier_no,
    count(*) FILTER (segment = 'Champions') AS champions,
    count(*) FILTER (segment = 'Loyal Customers') AS loyal_customers,
    count(*) FILTER (segment = 'New Customers') AS new_customers,
    count(*) FILTER (segment = 'Promising') AS promising,
    count(*) FILTER (segment = 'Needs Attention') AS needs_attention,
    count(*) FILTER (segment = 'At Risk') AS at_risk,
    count(*) FILTER (segment = 'Hibernating') AS hibernating,
    count(*) FILTER (segment = 'Lost') AS lost,
    count(*) FILTER (segment = 'Others') AS others
FROM sliced_customers
WHERE in_tier
GROUP BY slicer_id, customer_value_tier
