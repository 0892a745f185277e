SELECT t.user_id, t.source_file, t.line_no, t.activity_line_no, t.lat, t.lon, t.altitude, t.date_time
FROM lt t JOIN amode a USING (user_id, activity_line_no) WHERE a.mode = 'walk'
