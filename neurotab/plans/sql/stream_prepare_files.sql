SELECT * FROM kept_lines
