SELECT user_id, count(*) AS points, count(activity_line_no) AS labelled_points,
  CAST(count(activity_line_no) AS DOUBLE) / count(*) AS labelled_share FROM tp GROUP BY 1
