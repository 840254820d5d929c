WITH held AS (
    SELECT upper(split_part(feature, '_', 1)) AS side, split_part(feature, '_', 2) AS kind,
        split_part(feature, '_', 3) AS item, value, ((label = 1) = (side = 'CT'))::INT AS won
    FROM measures LEFT JOIN (FROM measured WHERE label IS NOT NULL) USING (feature)
    WHERE kind IN ('weapon', 'grenade')
)
SELECT side, kind, item, count(*) FILTER (value > 0) AS n_with, count(*) FILTER (value <= 0) AS n_without,
    avg(won) FILTER (value > 0) AS win_rate_with, avg(won) FILTER (value <= 0) AS win_rate_without
FROM held
GROUP BY ALL
