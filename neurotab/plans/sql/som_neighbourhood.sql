WITH used AS (
    SELECT unit
    FROM placed
    WHERE origin = 'archive' AND codebook = 'grid_5x5' AND contested
), pairs AS (
    SELECT unnest([0, 5, 10]) AS epoch, best.unit AS best_unit, other.unit,
        (best.grid_x - other.grid_x) ** 2 + (best.grid_y - other.grid_y) ** 2 AS apart,
        (SELECT count(*) FROM used WHERE used.unit = best.unit) AS hits
    FROM som_codebooks best JOIN som_codebooks other USING (codebook)
    WHERE codebook = 'grid_5x5'
)
SELECT epoch, best_unit, unit, 5 * exp(-epoch / 5) AS sigma, exp(-apart / (2 * sigma ** 2 + 1e-9)) AS influence,
    influence * hits AS pull
FROM pairs
