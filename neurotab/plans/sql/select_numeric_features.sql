SELECT snapshot_id, list_value(*COLUMNS('^(time_left|c?t_.*)$')) AS features, 46 AS n_features, round_winner AS label
FROM round_snapshots
