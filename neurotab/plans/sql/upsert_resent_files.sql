SELECT file_name, line_no, kept_lines.* EXCLUDE (line_no)
FROM kept_lines
JOIN (
    SELECT file_id, file_name
    FROM snapshot_files
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY exported_at DESC, file_id DESC) = 1
) USING (file_id)
