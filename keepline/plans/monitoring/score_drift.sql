-- Each run's distance from its model's first run.
-- uses: tiered_scores
WITH runs AS (
    SELECT
        model,
        scored_on,
        count(*) AS customers,
        avg(probability) AS mean_probability,
        first_value(scored_on) OVER history AS first_day,
        first_value(count(*)) OVER history AS first_size
    FROM tiered_scores
    GROUP BY model, scored_on
    WINDOW history AS (PARTITION BY model ORDER BY scored_on)
),
pooled AS (
    SELECT
        runs.*,
        probability,
        if(scores.scored_on = runs.scored_on, 1, 0) AS in_run,
        if(scores.scored_on = first_day, 1, 0) AS in_first,
        abs(sum(in_run) OVER rising / customers - sum(in_first) OVER rising / first_size) AS gap
    FROM runs
    JOIN tiered_scores AS scores ON scores.model = runs.model AND scores.scored_on IN (runs.scored_on, first_day)
    WINDOW rising AS (PARTITION BY runs.model, runs.scored_on ORDER BY probability)
),
bands AS (
    SELECT
        model,
        scored_on,
        greatest(sum(in_run) / max(customers), 1e-4) AS share,
        greatest(sum(in_first) / max(first_size), 1e-4) AS first_share,
        max(gap) AS gap
    FROM pooled
    GROUP BY model, scored_on, least(floor(probability * 10), 9)
)
SELECT
    model,
    scored_on,
    customers,
    mean_probability,
    sum((share - first_share) * ln(share / first_share)) AS psi,
    max(gap) AS ks
FROM runs
JOIN bands USING (model, scored_on)
GROUP BY model, scored_on, customers, mean_probability
