SELECT a.user_id, a.line_no, a.transportation_mode, a.start_date_time, a.end_date_time,
  a.end_date_time <= a.start_date_time AS inverted
FROM acts a WHERE NOT EXISTS (SELECT 1 FROM lt t WHERE t.user_id = a.user_id AND t.activity_line_no = a.line_no)
