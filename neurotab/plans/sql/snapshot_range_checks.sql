WITH faults AS (
    SELECT tournament_id, NOT finite AS incomplete, label IS NULL AS bad_winner,
        len([n FOR n IN [ct_players_alive, t_players_alive] IF isfinite(n) AND (n < 0 OR n > 5 OR n != floor(n))]) > 0
            AS bad_players,
        len([
            s FOR s IN [{h: ct_health, n: ct_players_alive}, {h: t_health, n: t_players_alive}]
            IF isfinite(s.h) AND (s.h < 0 OR s.h > 500 OR (isfinite(s.n) AND s.h > 100 * s.n))
        ]) > 0 AS bad_health,
        len([v FOR v IN [time_left, ct_money, t_money] IF isfinite(v) AND v < 0]) > 0 AS negative
    FROM archive
)
SELECT tournament_id, count(*) AS n_rows,
    count(*) FILTER (incomplete) AS n_incomplete,
    count(*) FILTER (bad_winner) AS n_bad_winner,
    count(*) FILTER (bad_players) AS n_bad_players,
    count(*) FILTER (bad_health) AS n_bad_health,
    count(*) FILTER (negative) AS n_negative,
    count(*) FILTER (NOT (incomplete OR bad_winner OR bad_players OR bad_health OR negative)) AS n_clean
FROM faults
GROUP BY tournament_id
