SELECT snapshot_id, ct_health, t_health, ct_money, t_money, time_left, bomb_planted, ct_players_alive, t_players_alive,
    label AS round_winner_numeric, count(*) OVER () AS n_rows, 9 AS n_columns
FROM archive
WHERE contested
ORDER BY snapshot_id
LIMIT 5
