SELECT *, (count(*) OVER (PARTITION BY batch_id))::INT AS batch_rows
FROM (
    SELECT snapshot_id, row_number() OVER (ORDER BY snapshot_id) - 1 AS row_pos, row_pos // 32 AS batch_id
    FROM archive
    WHERE finite AND contested
)
