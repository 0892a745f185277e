, o AS (SELECT *, lag(activity_line_no) OVER w AS pa, lag(user_id) OVER w AS pu, lag(date_time) OVER w AS prev_date_time
  FROM tp WINDOW w AS (ORDER BY date_time, activity_line_no IS NOT NULL, user_id, activity_line_no NULLS FIRST, source_file, line_no))
SELECT user_id, source_file, line_no, activity_line_no, date_time, prev_date_time,
  CAST(abs(trunc((epoch(date_time) - epoch(prev_date_time)) / 60)) AS INTEGER) AS gap_minutes
FROM o WHERE activity_line_no IS NOT NULL AND pa = activity_line_no AND pu = user_id
  AND abs(trunc((epoch(date_time) - epoch(prev_date_time)) / 60)) > 4
