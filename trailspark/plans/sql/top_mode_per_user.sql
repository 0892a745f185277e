SELECT user_id, transportation_mode, activity_count FROM (
  SELECT user_id, lower(transportation_mode) AS transportation_mode, count(*) AS activity_count
  FROM acts GROUP BY 1, 2)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY activity_count DESC, transportation_mode) = 1
