WITH lines AS (
    SELECT file_id, line_no,
        max(field) FILTER (name = 'map') AS map_name,
        max(flag) FILTER (name = 'bomb_planted') = 1 AS bomb_planted,
        max(field) FILTER (name = 'round_winner') AS round_winner,
        map_from_entries(list((name, number))) AS numbers,
        (SELECT list(column_name) FROM (DESCRIBE round_snapshots) WHERE column_type = 'DOUBLE') AS wanted
    FROM cells
    WHERE NOT repeats_header
    GROUP BY file_id, line_no
)
SELECT * EXCLUDE (numbers, wanted), list_transform(wanted, lambda name: numbers[name]) AS measures
FROM lines
