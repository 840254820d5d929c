SELECT map_name, bomb_planted = 1 AS bomb_planted,
    ['T', 'even', 'CT'][sign(ct_players_alive - t_players_alive) + 2] AS more_players,
    count(*) AS n_rows, sum(label)::BIGINT AS ct_wins, avg((predicted = label)::INT) AS accuracy,
    avg((p - label) ** 2) AS mse
FROM judged
WHERE network = 'h64_momentum'
GROUP BY ALL
