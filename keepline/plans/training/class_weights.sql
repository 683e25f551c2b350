-- Each class's training rows after a stratified quarter is held out, and their weights.
-- uses: churn_features
WITH classes AS (
    SELECT churned, count(*) AS customers, sum(count(*)) OVER () AS everyone, (everyone + 3) // 4 AS test_rows
    FROM churn_features
    GROUP BY churned
),
training AS (
    SELECT
        churned,
        customers,
        test_rows - sum(test_rows * customers // everyone) OVER () AS left_over,
        row_number() OVER (ORDER BY test_rows * customers % everyone DESC, churned) AS claim,
        CAST(customers - test_rows * customers // everyone - if(claim <= left_over, 1, 0) AS BIGINT) AS train_rows
    FROM classes
)
SELECT
    churned,
    customers,
    train_rows,
    sum(train_rows) OVER () / nullif(2 * train_rows, 0) AS balanced_weight,
    if(churned = 0, 1, (sum(train_rows) OVER () - train_rows) / greatest(train_rows, 1)) AS boosting_weight
FROM training
