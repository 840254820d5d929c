WITH used AS (
    SELECT unit, label, captured_at >= TIMESTAMP '2025-07-01' AS later
    FROM placed
    WHERE origin = 'archive' AND codebook = 'grid_20x20' AND contested AND label IS NOT NULL AND captured_at IS NOT NULL
), tested AS (
    SELECT unit, label AS actual,
        coalesce(avg(label) FILTER (NOT later) OVER (PARTITION BY unit) > 0.5, false)::INT AS predicted
    FROM used
    QUALIFY later
)
SELECT actual, predicted, count(unit) AS n_rows, (SELECT avg((actual = predicted)::INT) FROM tested) AS accuracy
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) matrix (actual, predicted) LEFT JOIN tested USING (actual, predicted)
GROUP BY actual, predicted
