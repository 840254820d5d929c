SELECT network, least(floor(10 * p), 9)::INT AS bin_no, count(*) AS n_rows, avg(p) AS mean_probability,
    avg(label) AS win_rate
FROM judged
GROUP BY ALL
