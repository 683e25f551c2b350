-- Each model's rounded metrics, and the winner.
-- uses: slice_quality
SELECT *, row_number() OVER (ORDER BY roc_auc DESC NULLS LAST, model <> 'boosted_trees', model) = 1 AS is_winner
FROM (
    SELECT
        model,
        cases,
        round_even(accuracy * 10000, 0) / 10000 AS accuracy,
        round_even(precision * 10000, 0) / 10000 AS precision,
        round_even(recall * 10000, 0) / 10000 AS recall,
        round_even(f1_score * 10000, 0) / 10000 AS f1_score,
        round_even(roc_auc * 10000, 0) / 10000 AS roc_auc
    FROM slice_quality
    WHERE dimension = 'all'
)
