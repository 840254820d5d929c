SELECT snapshot_id, unit AS best_unit, grid_x AS best_x, grid_y AS best_y, distance AS best_distance,
    second.unit AS second_unit, second.grid_x AS second_x, second.grid_y AS second_y,
    second.distance AS second_distance, (grid_x - second.grid_x) ** 2 + (grid_y - second.grid_y) ** 2 = 1 AS adjacent
FROM placed
WHERE origin = 'archive' AND codebook = 'grid_40x30' AND contested
