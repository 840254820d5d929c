WITH moments AS (
    SELECT *
    FROM scored
    WHERE origin = 'archive' AND network = 'h64_momentum' AND tournament_id IS NOT NULL AND captured_at IS NOT NULL
    QUALIFY id = min(id) OVER (PARTITION BY tournament_id, match_id, round_no, captured_at)
), swings AS (
    SELECT *, p - lag(p) OVER (PARTITION BY tournament_id, match_id, round_no ORDER BY captured_at) AS swing
    FROM moments
)
SELECT tournament_id, (row_number() OVER (PARTITION BY tournament_id ORDER BY abs(swing) DESC, id))::INT AS swing_rank,
    snapshot_id, match_id, round_no, p AS probability, swing
FROM swings
WHERE swing IS NOT NULL
QUALIFY swing_rank <= 10
