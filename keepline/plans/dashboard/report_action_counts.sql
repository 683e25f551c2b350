-- Customers per recommended action.
-- uses: customer_mart
SELECT recommended_action, count(*) AS customers FROM customer_mart GROUP BY recommended_action
