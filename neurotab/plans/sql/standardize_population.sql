WITH used AS (
    SELECT *
    FROM measured
    WHERE contested AND feature != 'bomb_planted'
    QUALIFY bool_and(value IS NOT NULL) OVER (PARTITION BY id)
), standardized AS (
    SELECT id, label, feature,
        (value - avg(value) OVER own) / coalesce(nullif(stddev_pop(value) OVER own, 0), 1) AS value
    FROM used
    WINDOW own AS (PARTITION BY feature)
)
SELECT id AS snapshot_id, list(value ORDER BY place) AS features, label
FROM standardized
JOIN (SELECT column_name AS feature, row_number() OVER () AS place FROM (DESCRIBE round_snapshots)) USING (feature)
GROUP BY ALL
