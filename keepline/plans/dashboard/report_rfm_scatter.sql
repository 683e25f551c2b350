-- One chart point per customer.
-- uses: churn_features
SELECT customer_id, recency_days, frequency, monetary, segment FROM churn_features
