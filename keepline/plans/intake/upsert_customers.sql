-- The customers after each one's latest change.
SELECT customer_id, signup_date, age, gender, region, acquisition_channel, update_id AS last_update_id
FROM customer_updates
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
    AND NOT is_deleted
UNION ALL
SELECT customer_id, signup_date, age, gender, region, acquisition_channel, NULL
FROM customers
ANTI JOIN customer_updates USING (customer_id)
