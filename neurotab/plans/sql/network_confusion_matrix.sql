WITH matrix AS (
    SELECT network, unnest([0, 0, 1, 1]) AS label, unnest([0, 1, 0, 1]) AS predicted
    FROM (SELECT DISTINCT network FROM network_weights)
)
SELECT network, label AS actual, predicted, count(id) AS n_rows,
    n_rows / nullif(sum(n_rows) OVER (PARTITION BY network, label), 0) AS share_of_actual
FROM matrix LEFT JOIN judged USING (network, label, predicted)
GROUP BY network, label, predicted
