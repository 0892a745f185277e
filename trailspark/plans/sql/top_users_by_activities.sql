SELECT CAST(row_number() OVER (ORDER BY activity_count DESC, user_id) AS INTEGER) AS rank,
  user_id, activity_count
FROM (SELECT user_id, count(*) AS activity_count FROM acts GROUP BY user_id)
QUALIFY rank <= 20
