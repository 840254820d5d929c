SELECT captured_at::DATE AS play_date, hour(captured_at)::INT AS play_hour, unit, count(*) AS hits,
    count(*) FILTER (epoch_us(sent_at) - epoch_us(captured_at) > 60000000) AS late_hits, avg(distance) AS mean_distance
FROM placed
WHERE origin = 'feed' AND codebook = 'grid_5x5' AND contested AND captured_at IS NOT NULL
GROUP BY ALL
