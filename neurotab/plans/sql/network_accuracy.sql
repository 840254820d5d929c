SELECT network, count(id) AS n_rows, count(*) FILTER (predicted = label) AS n_correct,
    n_correct / nullif(n_rows, 0) AS accuracy, 100 * accuracy AS accuracy_percent,
    (rank() OVER (ORDER BY n_correct DESC))::INT AS accuracy_rank
FROM networks LEFT JOIN judged USING (network)
GROUP BY network
