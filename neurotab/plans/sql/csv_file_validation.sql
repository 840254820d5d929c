SELECT file_id, file_name,
    CASE WHEN usable THEN 'ok' WHEN NOT usable THEN 'missing_columns' ELSE 'empty' END AS status,
    count(body.line_no) AS n_lines,
    count(body.line_no) - count(accepted.line_no) AS n_rejected,
    count(accepted.line_no) - count(kept.line_no) AS n_full_health,
    count(kept.line_no) AS n_kept,
    count(kept.line_no) - count(kept.round_winner_numeric) AS n_unlabelled
FROM snapshot_files
LEFT JOIN headers USING (file_id)
LEFT JOIN (SELECT file_id, line_no FROM body) body USING (file_id)
LEFT JOIN accepted_lines accepted USING (file_id, line_no)
LEFT JOIN kept_lines kept USING (file_id, line_no)
GROUP BY ALL
