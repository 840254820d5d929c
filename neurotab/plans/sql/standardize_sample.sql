SELECT snapshot_id,
    (COLUMNS(* EXCLUDE (snapshot_id, label)) - avg(COLUMNS(* EXCLUDE (snapshot_id, label))) OVER ())
        / coalesce(nullif(stddev_samp(COLUMNS(* EXCLUDE (snapshot_id, label))) OVER (), 0), 1),
    label
FROM (
    SELECT snapshot_id, label,
        ct_health, t_health, ct_money, t_money, time_left, bomb_planted, ct_players_alive, t_players_alive
    FROM archive
    WHERE finite AND contested
)
