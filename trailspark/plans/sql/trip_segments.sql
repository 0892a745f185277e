, o AS (SELECT *, lag(date_time) OVER w AS pt, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
  FROM tp WINDOW w AS (PARTITION BY user_id ORDER BY date_time, source_file, line_no)),
s AS (SELECT *, CASE WHEN pt IS NULL OR epoch(date_time) - epoch(pt) >= 300 THEN 1 ELSE 0 END AS st FROM o),
k AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY date_time, source_file, line_no ROWS UNBOUNDED PRECEDING) AS trip FROM s)
SELECT user_id, min(date_time) AS trip_start, max(date_time) AS trip_end, count(*) AS points,
  count(activity_line_no) AS labelled_points,
  coalesce(sum(CASE WHEN st = 0 THEN 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(lat) - radians(plat)) / 2), 2)
   + cos(radians(plat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(plon)) / 2), 2)))) END), 0.0) AS distance_km
FROM k GROUP BY user_id, trip
