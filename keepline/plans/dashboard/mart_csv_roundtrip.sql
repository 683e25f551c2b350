-- CSV keeps every value of the reporting table, except that empty text comes back null.
-- uses: customer_mart
SELECT * REPLACE (
    nullif(customer_id, '') AS customer_id,
    nullif(gender, '') AS gender,
    nullif(region, '') AS region,
    nullif(acquisition_channel, '') AS acquisition_channel
)
FROM customer_mart
