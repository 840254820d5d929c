WITH used AS (
    SELECT match_id, round_no, captured_at, unit
    FROM placed
    WHERE origin = 'archive' AND codebook = 'grid_5x5' AND contested AND captured_at IS NOT NULL
    QUALIFY id = min(id) OVER (PARTITION BY match_id, round_no, captured_at)
)
SELECT from_unit, unit AS to_unit, count(*) AS n_moves,
    n_moves / sum(n_moves) OVER (PARTITION BY from_unit) AS move_share
FROM (SELECT unit, lag(unit) OVER (PARTITION BY match_id, round_no ORDER BY captured_at) AS from_unit FROM used)
WHERE from_unit IS NOT NULL
GROUP BY from_unit, unit
