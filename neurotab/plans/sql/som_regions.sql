WITH RECURSIVE used AS (
    SELECT unit, label
    FROM placed
    WHERE origin = 'archive' AND codebook = 'grid_20x20' AND contested AND label IS NOT NULL
), links AS (
    SELECT own.unit, other.unit AS neighbour
    FROM som_codebooks own JOIN som_codebooks other USING (codebook)
    WHERE codebook = 'grid_20x20' AND abs(own.grid_x - other.grid_x) + abs(own.grid_y - other.grid_y) = 1
        AND list_distance(own.weights, other.weights) < 0.35
), reach (unit, reached) AS (
    SELECT unit, unit FROM som_codebooks WHERE codebook = 'grid_20x20'
    UNION
    SELECT reach.unit, neighbour FROM reach JOIN links ON links.unit = reached
)
SELECT first_unit, count(DISTINCT unit)::INT AS n_units, count(label) AS hits, coalesce(avg(label), 0) AS win_rate
FROM (SELECT unit, min(reached) AS first_unit FROM reach GROUP BY unit) LEFT JOIN used USING (unit)
GROUP BY first_unit
