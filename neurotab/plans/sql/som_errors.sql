SELECT codebook, count(id) AS n_rows, avg(distance) AS quantization_error,
    avg(distance * distance) AS squared_quantization_error,
    avg(((grid_x - second.grid_x) ** 2 + (grid_y - second.grid_y) ** 2 > 1)::INT) AS topographic_error
FROM (SELECT DISTINCT codebook FROM som_codebooks)
LEFT JOIN (FROM placed WHERE origin = 'archive' AND contested) USING (codebook)
GROUP BY codebook
