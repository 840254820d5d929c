SELECT captured_at::DATE AS play_date, count(*) AS n_scored, count(label) AS n_labelled,
    avg((predicted = label)::INT) AS accuracy, avg((p - label) ** 2) AS mse
FROM scored
WHERE origin = 'feed' AND network = 'h64_momentum' AND contested AND captured_at IS NOT NULL
GROUP BY ALL
