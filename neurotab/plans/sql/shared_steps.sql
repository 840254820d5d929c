-- Steps that several analyses build on, stated in the plainest way and with no regard for speed.
WITH RECURSIVE

-- A round is decided by its latest result.
rulings AS (
    SELECT match_id, round_no, round_winner
    FROM round_results
    QUALIFY row_number() OVER (PARTITION BY match_id, round_no ORDER BY decided_at DESC, result_id DESC) = 1
),
observations AS NOT MATERIALIZED (
    SELECT 'archive' AS origin, snapshot_id AS id, * FROM round_snapshots
    UNION ALL BY NAME
    SELECT 'feed' AS origin, message_id AS id, *
    FROM (SELECT DISTINCT * FROM snapshot_feed) LEFT JOIN rulings USING (match_id, round_no)
),
encoded AS NOT MATERIALIZED (
    SELECT * REPLACE (bomb_planted::INT AS bomb_planted),
        CASE round_winner WHEN 'CT' THEN 1 WHEN 'T' THEN 0 END AS label,
        ct_health IS DISTINCT FROM 500 OR t_health IS DISTINCT FROM 500 AS contested,
        [ct_health, t_health, ct_money, t_money, time_left, bomb_planted::INT, ct_players_alive, t_players_alive] AS x,
        len(list_filter(x, lambda v: isfinite(v))) = 8 AS finite
    FROM observations
),
archive AS NOT MATERIALIZED (SELECT * FROM encoded WHERE origin = 'archive'),
feed AS NOT MATERIALIZED (SELECT * FROM encoded WHERE origin = 'feed'),

measures AS (SELECT column_name AS feature FROM (DESCRIBE round_snapshots) WHERE column_type IN ('DOUBLE', 'BOOLEAN')),
networks AS (SELECT DISTINCT network FROM network_weights),

-- A row per archived snapshot and measure, with null for a value that is not finite.
measured AS (
    SELECT id, label, contested, feature, CASE WHEN isfinite(raw) THEN raw END AS value
    FROM (
        SELECT * EXCLUDE (tournament_id, match_id, round_no, captured_at, map_name, round_winner)
            REPLACE (bomb_planted::INT::DOUBLE AS bomb_planted)
        FROM round_snapshots
    ) UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE (snapshot_id))))
    JOIN archive USING (snapshot_id)
),

scaled AS NOT MATERIALIZED (
    SELECT *,
        (SELECT list(center ORDER BY feature_no) FROM feature_scales) AS centers,
        (SELECT list(spread ORDER BY feature_no) FROM feature_scales) AS spreads
    FROM encoded
    WHERE finite
),
points AS NOT MATERIALIZED (
    SELECT *, list_transform(x, lambda v, i: (v - centers[i]) / spreads[i]) AS z FROM scaled
),

-- Every finite row with each unit of each stored map, and with its two nearest units.
distances AS NOT MATERIALIZED (
    SELECT origin, id, codebook, unit, grid_x, grid_y, list_distance(z, weights) AS distance
    FROM (SELECT origin, id, z, unnest((SELECT list(DISTINCT codebook) FROM som_codebooks)) AS codebook FROM points)
    JOIN som_codebooks USING (codebook)
),
placed AS NOT MATERIALIZED (
    SELECT points.*, codebook, unnest(two[1]), two[2] AS second
    FROM (
        SELECT origin, id, codebook, min({distance: distance, unit: unit, grid_x: grid_x, grid_y: grid_y}, 2) AS two
        FROM distances
        GROUP BY ALL
    )
    JOIN points USING (origin, id)
),

-- Every finite row through each stored network, layer by layer.
signals (origin, id, network, layer, sums, outputs) AS (
    SELECT origin, id, unnest((SELECT list(DISTINCT network) FROM network_weights)), 0, z, z FROM points
    UNION ALL
    SELECT origin, id, s.network, w.layer,
        list(bias + list_dot_product(weights, outputs) ORDER BY neuron),
        list(greatest(bias + list_dot_product(weights, outputs), 0) ORDER BY neuron)
    FROM signals s JOIN network_weights w ON w.network = s.network AND w.layer = s.layer + 1
    GROUP BY ALL
),
scored AS NOT MATERIALIZED (
    SELECT points.*, network, 1 / (1 + exp(-total)) AS p, (p > 0.5)::INT AS predicted
    FROM (SELECT origin, id, network, arg_max(sums[1], layer) AS total FROM signals GROUP BY ALL)
    JOIN points USING (origin, id)
),
judged AS (SELECT * FROM scored WHERE origin = 'archive' AND contested AND label IS NOT NULL),

-- Every line of every delivered file, and what becomes of it.
split_lines AS (
    SELECT file_id, line_no::INT AS line_no, line,
        list_transform(
            regexp_extract_all(line || ',', '((?:[^,"]|"[^"]*")*),', 1),
            lambda f: CASE WHEN regexp_full_match(f, '"([^"]|"")*"') THEN replace(f[2:-2], '""', '"') ELSE f END
        ) AS fields
    FROM (
        SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM (SELECT *, regexp_split_to_array(csv_text, '\r?\n') AS lines FROM snapshot_files)
        WHERE csv_text != ''
    )
),
headers AS (
    SELECT file_id, line AS header, fields AS names,
        list_has_all(fields, list_append((SELECT list(feature) FROM feature_scales), 'round_winner')) AS usable
    FROM split_lines
    WHERE line_no = 1
),
body AS (
    SELECT *, len(fields) = len(names) AND len(regexp_extract_all(line, '"')) % 2 = 0 AS well_formed
    FROM split_lines JOIN headers USING (file_id)
    WHERE line_no > 1 AND line != ''
),
cells AS (
    SELECT file_id, line_no, name, nullif(field, '') AS field, line = header AS repeats_header,
        CASE lower(field) WHEN 'true' THEN 1 WHEN 'false' THEN 0 END AS flag,
        CASE WHEN regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
            AND isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE) END AS number
    FROM (
        SELECT *, unnest(names) AS name, unnest(fields) AS field, generate_subscripts(names, 1) AS place
        FROM body
        WHERE well_formed
    )
    WHERE place = list_position(names, name)
),
accepted_lines AS (
    SELECT file_id, line_no,
        max(number) FILTER (name = 'ct_health') AS ct_health,
        max(number) FILTER (name = 't_health') AS t_health,
        max(number) FILTER (name = 'ct_money') AS ct_money,
        max(number) FILTER (name = 't_money') AS t_money,
        max(number) FILTER (name = 'time_left') AS time_left,
        max(flag) FILTER (name = 'bomb_planted') AS bomb_planted,
        max(number) FILTER (name = 'ct_players_alive') AS ct_players_alive,
        max(number) FILTER (name = 't_players_alive') AS t_players_alive,
        max(CASE field WHEN 'CT' THEN 1 WHEN 'T' THEN 0 END) FILTER (name = 'round_winner') AS round_winner_numeric
    FROM cells JOIN headers USING (file_id) LEFT JOIN feature_scales ON feature = name
    WHERE usable
    GROUP BY file_id, line_no
    HAVING bool_and(feature IS NULL OR field IS NULL OR IF(name = 'bomb_planted', flag, number) IS NOT NULL)
),
kept_lines AS (SELECT * FROM accepted_lines WHERE ct_health IS DISTINCT FROM 500 OR t_health IS DISTINCT FROM 500)
