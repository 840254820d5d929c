WITH batches AS (
    SELECT network, count(*) AS size, sum((p - label) ** 2) AS error
    FROM (SELECT *, (row_number() OVER (PARTITION BY network ORDER BY id) - 1) // 32 AS batch FROM judged)
    GROUP BY network, batch
)
SELECT network, coalesce(sum(size), 0)::BIGINT AS n_rows, count(size) AS n_batches,
    avg(error / size) AS batch_mean_loss, sum(error) / sum(size) AS row_mean_loss
FROM networks LEFT JOIN batches USING (network)
GROUP BY network
