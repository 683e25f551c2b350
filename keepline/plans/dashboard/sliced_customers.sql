-- The customers that pass a selection's first three lists, and whether they pass its risk tiers.
-- uses: exact_mart
SELECT
    slicer_id,
    exact_mart.*,
    coalesce(len(risk_tiers), 0) = 0 OR list_contains(risk_tiers, risk_tier) AS in_tier
FROM saved_slicers
JOIN exact_mart
    ON (coalesce(len(segments), 0) = 0 OR list_contains(segments, segment))
    AND (coalesce(len(regions), 0) = 0 OR list_contains(regions, region))
    AND (coalesce(len(channels), 0) = 0 OR list_contains(channels, acquisition_channel))
