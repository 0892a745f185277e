, wp AS (SELECT t.* FROM lt t JOIN amode a USING (user_id, activity_line_no)
  WHERE a.mode = 'walk' AND year(a.start_date_time) = 2008 AND t.user_id = '112'),
ws2 AS (SELECT *, lag(activity_line_no) OVER w AS pa, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
  FROM wp WINDOW w AS (ORDER BY date_time, source_file, line_no))
SELECT '112' AS user_id, coalesce(sum(CASE WHEN pa = activity_line_no THEN
  2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(lat) - radians(plat)) / 2), 2)
   + cos(radians(plat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(plon)) / 2), 2)))) END), 0.0) AS distance_km
FROM ws2
