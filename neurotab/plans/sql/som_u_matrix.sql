SELECT codebook, own.unit, own.grid_x, own.grid_y, count(*)::INT AS n_neighbours,
    avg(list_distance(own.weights, other.weights)) AS u_value
FROM som_codebooks own JOIN som_codebooks other USING (codebook)
WHERE greatest(abs(own.grid_x - other.grid_x), abs(own.grid_y - other.grid_y)) = 1
GROUP BY ALL
