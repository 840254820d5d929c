WITH used AS (
    SELECT date_trunc('month', captured_at)::DATE AS month_start, unit, distance
    FROM placed
    WHERE origin = 'archive' AND codebook = 'grid_20x20' AND contested AND captured_at IS NOT NULL
), shares AS (
    SELECT month_start, unit, count(distance) AS hits, sum(distance) AS total,
        hits / sum(hits) OVER (PARTITION BY month_start) AS own,
        sum(hits) OVER (PARTITION BY unit) / sum(hits) OVER () AS overall
    FROM (SELECT month_start, unnest(range(400)) AS unit FROM (SELECT DISTINCT month_start FROM used))
    LEFT JOIN used USING (month_start, unit)
    GROUP BY month_start, unit
)
SELECT month_start, sum(hits)::BIGINT AS n_rows, sum(total) / sum(hits) AS quantization_error,
    sum(abs(own - overall)) / 2 AS hit_shift
FROM shares
GROUP BY month_start
