WITH used AS (
    SELECT id, unit
    FROM placed
    WHERE origin = 'archive' AND codebook = 'grid_20x20' AND contested AND label IS NOT NULL
), both_models AS (
    SELECT unit, label, p, predicted FROM used JOIN judged USING (id) WHERE network = 'h64_momentum'
)
SELECT unit, grid_x, grid_y, count(p) AS hits, count(*) FILTER (predicted != label) AS n_wrong,
    avg(p) AS mean_probability, avg((p - label) ** 2) AS mse
FROM som_codebooks LEFT JOIN both_models USING (unit)
WHERE codebook = 'grid_20x20'
GROUP BY ALL
