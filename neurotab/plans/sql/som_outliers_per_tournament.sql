SELECT tournament_id, (row_number() OVER (PARTITION BY tournament_id ORDER BY distance DESC, id))::INT AS outlier_rank,
    snapshot_id, unit, distance
FROM placed
WHERE origin = 'archive' AND codebook = 'grid_20x20' AND contested AND tournament_id IS NOT NULL
QUALIFY outlier_rank <= 10
