SELECT file_path, user_dir, CAST(newline_count AS INTEGER) AS newline_count FROM latest WHERE newline_count > 2506
