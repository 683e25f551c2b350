-- Accounts per move between tiers from each run to its model's next.
-- uses: tiered_scores
WITH pairs AS (
    SELECT model, scored_on AS from_day, lead(scored_on) OVER (PARTITION BY model ORDER BY scored_on) AS to_day
    FROM (SELECT DISTINCT model, scored_on FROM model_scores)
    QUALIFY to_day IS NOT NULL
),
origins AS (
    SELECT pairs.*, customer_id, risk_tier AS origin
    FROM pairs
    JOIN tiered_scores ON pairs.model = tiered_scores.model AND from_day = scored_on
),
destinations AS (
    SELECT pairs.*, customer_id, risk_tier AS destination
    FROM pairs
    JOIN tiered_scores ON pairs.model = tiered_scores.model AND to_day = scored_on
)
SELECT
    model,
    from_day,
    to_day,
    coalesce(origin, 'Unscored') AS from_tier,
    coalesce(destination, 'Unscored') AS to_tier,
    count(*) AS customers
FROM origins
FULL JOIN destinations USING (model, from_day, to_day, customer_id)
GROUP BY ALL
