-- The rank-sum form: tied rows share the mean of their ranks.
WITH ranked AS (
    SELECT network, label, (rank() OVER by_p + count(*) OVER by_p) / 2 AS mean_rank
    FROM judged
    WINDOW by_p AS (PARTITION BY network ORDER BY p)
)
SELECT network, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
    (sum(mean_rank * label) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
FROM networks LEFT JOIN ranked USING (network)
GROUP BY network
