SELECT feature, count(value) AS n_values, count(id) - count(value) AS n_missing, avg(value) AS mean,
    stddev_samp(value) AS std_sample, stddev_pop(value) AS std_population,
    coalesce(nullif(std_sample, 0), 1) AS divisor
FROM measures LEFT JOIN (FROM measured WHERE contested) USING (feature)
GROUP BY feature
