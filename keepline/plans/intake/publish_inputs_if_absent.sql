-- The first set-up writes each input in full and the second keeps it.
SELECT
    unnest([1, 2]) AS run_no,
    table_name,
    unnest(['written', 'kept']) AS action,
    row_count,
    column_count
FROM (
    SELECT 'customers' AS table_name, count(*) AS row_count, 6 AS column_count FROM customers
    UNION ALL SELECT 'purchases', count(*), 7 FROM purchases
    UNION ALL SELECT 'engagement', count(*), 5 FROM engagement
)
