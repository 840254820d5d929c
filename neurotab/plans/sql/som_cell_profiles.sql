WITH used AS (
    SELECT id, unit
    FROM placed
    WHERE origin = 'archive' AND codebook = 'grid_5x5' AND contested
)
SELECT unit, feature, count(value) AS n_values, avg(value) AS unit_mean, max(overall) AS overall_mean
FROM (SELECT *, avg(value) OVER (PARTITION BY feature) AS overall FROM used JOIN measured USING (id))
GROUP BY ALL
