, gp AS (SELECT user_id, source_file, line_no, activity_line_no, date_time,
  lag(date_time) OVER (PARTITION BY user_id, activity_line_no ORDER BY date_time, source_file, line_no) AS prev_date_time
  FROM lt),
g5 AS (SELECT *, CAST(trunc((epoch(date_time) - epoch(prev_date_time)) / 60) AS INTEGER) AS gap_minutes FROM gp
  WHERE prev_date_time IS NOT NULL AND trunc((epoch(date_time) - epoch(prev_date_time)) / 60) >= 5)
SELECT user_id, count(DISTINCT activity_line_no) AS invalid_count FROM g5 GROUP BY 1
