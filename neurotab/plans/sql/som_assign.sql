SELECT snapshot_id, unit, grid_x, grid_y, distance
FROM round_snapshots
LEFT JOIN (SELECT * FROM placed WHERE origin = 'archive' AND codebook = 'grid_20x20') USING (snapshot_id)
