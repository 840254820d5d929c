SELECT message_id, ct_health, t_health, ct_money, t_money, time_left, bomb_planted, ct_players_alive, t_players_alive,
    label AS round_winner_numeric
FROM feed
WHERE contested
