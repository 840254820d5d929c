WITH entries AS (
    SELECT id, feature, place, center, spread, IF(isfinite(raw), raw, NULL) AS known
    FROM (SELECT id, unnest(x) AS raw, generate_subscripts(x, 1) AS place FROM archive)
    JOIN feature_scales ON place = feature_no + 1
),
donors AS (
    SELECT id, unit, weights
    FROM entries JOIN som_codebooks ON codebook = 'grid_20x20'
    WHERE known IS NOT NULL AND id IN (SELECT id FROM entries WHERE known IS NULL)
    GROUP BY id, unit, weights
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY sum(((known - center) / spread - weights[place]) ** 2 ORDER BY place), unit
    ) = 1
),
completed AS (
    SELECT id, (count(*) - count(known))::INT AS n_missing, unit AS donor_unit,
        list(coalesce(known, weights[place] * spread + center) ORDER BY place) AS filled
    FROM entries LEFT JOIN donors USING (id)
    GROUP BY id, unit
)
SELECT snapshot_id, n_missing, donor_unit, filled[1] AS ct_health, filled[2] AS t_health, filled[3] AS ct_money,
    filled[4] AS t_money, filled[5] AS time_left, (filled[6] > 0.5)::INT AS bomb_planted,
    filled[7] AS ct_players_alive, filled[8] AS t_players_alive, label AS round_winner_numeric
FROM archive JOIN completed USING (id)
