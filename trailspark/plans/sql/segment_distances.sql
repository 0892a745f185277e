SELECT source_file, line_no, user_id, activity_line_no, date_time, segment_km FROM seg
