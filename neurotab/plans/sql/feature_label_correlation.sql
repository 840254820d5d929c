SELECT feature, count(value) AS n_values,
    avg(value) FILTER (label = 1) AS mean_ct_win,
    avg(value) FILTER (label = 0) AS mean_t_win,
    CASE WHEN isfinite(corr(value, label)) THEN corr(value, label) END AS correlation
FROM measures LEFT JOIN (FROM measured WHERE contested AND label IS NOT NULL) USING (feature)
GROUP BY feature
