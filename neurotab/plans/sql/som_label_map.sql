WITH used AS (
    SELECT unit, label
    FROM placed
    WHERE origin = 'archive' AND codebook = 'grid_20x20' AND contested AND label IS NOT NULL
)
SELECT unit, grid_x, grid_y, count(label) AS hits, count(*) FILTER (label = 1) AS ct_wins,
    coalesce(avg(label), 0) AS win_rate
FROM som_codebooks LEFT JOIN used USING (unit)
WHERE codebook = 'grid_20x20'
GROUP BY ALL
