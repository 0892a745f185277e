, ap AS (SELECT t.* FROM lt t JOIN amode a USING (user_id, activity_line_no) WHERE a.mode = 'walk' AND t.altitude <> -777),
st AS (SELECT source_file, line_no, user_id, activity_line_no, altitude,
  CAST(CASE WHEN lag(activity_line_no) OVER w = activity_line_no THEN greatest(altitude - lag(altitude) OVER w, 0) END AS INTEGER) AS gain
  FROM ap WINDOW w AS (PARTITION BY user_id ORDER BY date_time, source_file, line_no))
SELECT u.id AS user_id, CAST(coalesce(g.g, 0) AS BIGINT) AS altitude_gain
FROM users u LEFT JOIN (SELECT user_id, sum(gain) AS g FROM st GROUP BY 1) g ON g.user_id = u.id
