WITH used AS (
    SELECT id, unit
    FROM placed
    WHERE origin = 'archive' AND codebook = 'grid_40x30' AND contested
)
SELECT unit, grid_x, grid_y, count(id) AS hits, coalesce(hits / nullif(sum(hits) OVER (), 0), 0) AS hit_share
FROM som_codebooks LEFT JOIN used USING (unit)
WHERE codebook = 'grid_40x30'
GROUP BY unit, grid_x, grid_y
