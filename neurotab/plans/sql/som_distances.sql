SELECT id AS snapshot_id, unit, grid_x, grid_y, distance * distance AS squared_distance, distance
FROM distances JOIN archive USING (origin, id)
WHERE codebook = 'grid_3x2' AND contested
