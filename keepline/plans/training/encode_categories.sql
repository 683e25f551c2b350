-- Each customer's alphabetical code for the three categories.
SELECT
    customer_id,
    CAST(dense_rank() OVER (ORDER BY coalesce(gender, 'nan')) - 1 AS INT) AS gender_enc,
    CAST(dense_rank() OVER (ORDER BY coalesce(region, 'nan')) - 1 AS INT) AS region_enc,
    CAST(dense_rank() OVER (ORDER BY coalesce(acquisition_channel, 'nan')) - 1 AS INT) AS acquisition_channel_enc
FROM customers
