-- Sign-ups per calendar month.
SELECT CAST(date_trunc('month', signup_date) AS DATE) AS signup_month, count(*) AS customers
FROM customers
WHERE signup_date IS NOT NULL
GROUP BY signup_month
