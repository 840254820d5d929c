SELECT codebook, unit, feature, grid_x, grid_y, weight, weight * spread + center AS raw_value
FROM (SELECT *, unnest(weights) AS weight, generate_subscripts(weights, 1) - 1 AS feature_no FROM som_codebooks)
JOIN feature_scales USING (feature_no)
