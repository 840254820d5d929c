WITH sides AS (
    SELECT id, label, value, upper(split_part(feature, '_', 1)) AS side,
        regexp_replace(feature, '^c?t_', '') AS resource
    FROM measures LEFT JOIN (FROM measured WHERE label IS NOT NULL) USING (feature)
    WHERE resource IN ('money', 'health', 'armor', 'players_alive')
)
SELECT own.resource, own.side AS leader,
    count(*) FILTER (own.value > other.value) AS n_rows,
    count(*) FILTER (own.value > other.value AND (own.label = 1) = (own.side = 'CT')) AS n_wins,
    n_wins / nullif(n_rows, 0) AS win_rate
FROM sides own JOIN sides other ON own.id IS NOT DISTINCT FROM other.id AND own.resource = other.resource
WHERE own.side != other.side
GROUP BY own.resource, own.side
