-- The bars of the four charts that count customers, per selection.
-- uses: sliced_customers
SELECT slicer_id, chart, bar, count(*) AS customers, count(*) / max(selected) AS share
FROM (
    SELECT
        slicer_id,
        count(*) OVER (PARTITION BY slicer_id) AS selected,
        unnest(['segment', 'risk_tier', 'recommended_action', 'signup_month']) AS chart,
        unnest([segment, risk_tier, recommended_action, strftime(signup_date, '%Y-%m')]) AS bar
    FROM sliced_customers
    WHERE in_tier
)
GROUP BY slicer_id, chart, bar
