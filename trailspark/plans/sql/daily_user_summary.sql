SELECT user_id, CAST(date_time AS DATE) AS day, count(*) AS points, count(activity_line_no) AS labelled_points,
  min(date_time) AS first_time, max(date_time) AS last_time, count(DISTINCT activity_line_no) AS activities
FROM tp GROUP BY 1, 2
