SELECT CAST(date_trunc('month', date_time) AS DATE) AS month, count(DISTINCT user_id) AS users,
  count(*) AS points
FROM tp GROUP BY 1
