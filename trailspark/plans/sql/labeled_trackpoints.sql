SELECT user_id, source_file, line_no, date_time, activity_line_no FROM lt
