, ap AS (SELECT t.* FROM lt t JOIN amode a USING (user_id, activity_line_no) WHERE a.mode = 'walk' AND t.altitude <> -777),
o AS (SELECT *, lag(activity_line_no || '/' || user_id, 1) OVER w AS a1, lag(activity_line_no || '/' || user_id, 2) OVER w AS a2,
  lag(altitude, 1) OVER w AS alt1, activity_line_no || '/' || user_id AS a0
  FROM ap WINDOW w AS (ORDER BY date_time, user_id, activity_line_no, source_file, line_no)),
g AS (SELECT *, CASE WHEN a1 IS NULL THEN 9999 WHEN a2 IS NOT NULL AND a2 <> a1 THEN 9999 ELSE alt1 END AS prev_alt FROM o)
SELECT user_id, CAST(sum(CASE WHEN a1 = a0 AND altitude > prev_alt THEN altitude - prev_alt ELSE 0 END) AS BIGINT) AS altitude_gain
FROM g GROUP BY user_id
