WITH files AS (
    SELECT name, count(DISTINCT file_id) AS n_files
    FROM (SELECT file_id, unnest(names) AS name FROM headers)
    GROUP BY name
)
SELECT name AS column_name, n_files, count(field) AS n_values, count(line_no) - count(field) AS n_missing,
    CASE count(field)
        WHEN 0 THEN 'double'
        WHEN count(flag) THEN 'boolean'
        WHEN count(try_cast(field AS BIGINT)) FILTER (regexp_full_match(field, '[+-]?[0-9]+')) THEN 'bigint'
        WHEN count(number) THEN 'double'
        ELSE 'string'
    END AS inferred_type
FROM files LEFT JOIN (SELECT * FROM cells WHERE NOT repeats_header) USING (name)
GROUP BY name, n_files
