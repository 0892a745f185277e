, n AS (SELECT user_id, source_file, line_no, activity_line_no, date_time,
  lead(date_time) OVER (PARTITION BY user_id, activity_line_no ORDER BY date_time, source_file, line_no) AS next_date_time FROM lt)
SELECT *, CAST(trunc((epoch(next_date_time) - epoch(date_time)) / 60) AS INTEGER) AS minutes_to_next FROM n
