WITH seen AS (
    SELECT *
    FROM (SELECT unnest(x) AS value, unnest(range(8)) AS feature_no FROM feed WHERE contested)
    WHERE isfinite(value)
)
SELECT feature, count(value) AS n_values, avg(value) AS mean, stddev_samp(value) AS std_sample,
    (mean - center) / spread AS shift
FROM feature_scales LEFT JOIN seen USING (feature_no)
GROUP BY feature, center, spread
