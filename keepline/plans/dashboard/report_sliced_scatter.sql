-- One chart point per saved selection and customer in it.
-- uses: sliced_customers
SELECT slicer_id, customer_id, recency_days, frequency, monetary, segment FROM sliced_customers WHERE in_tier
