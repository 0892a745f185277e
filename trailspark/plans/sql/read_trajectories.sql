SELECT user_id, source_file, line_no, lat, lon, altitude, date_days, date_time FROM pts
