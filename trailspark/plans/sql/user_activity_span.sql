SELECT u.id AS user_id, coalesce(p.points, 0) AS points, p.first_seen, p.last_seen,
  coalesce(p.active_days, 0) AS active_days, coalesce(a.n, 0) AS activities
FROM users u
LEFT JOIN (SELECT user_id, count(*) AS points, min(date_time) AS first_seen, max(date_time) AS last_seen,
  count(DISTINCT CAST(date_time AS DATE)) AS active_days FROM tp GROUP BY 1) p ON p.user_id = u.id
LEFT JOIN (SELECT user_id, count(*) AS n FROM acts GROUP BY 1) a ON a.user_id = u.id
