, o AS (SELECT user_id, source_file, line_no, date_time, lat, lon,
  lag(date_time) OVER w AS prev_date_time, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
  FROM tp WINDOW w AS (PARTITION BY user_id ORDER BY date_time, source_file, line_no)),
d AS (SELECT *, 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(lat) - radians(plat)) / 2), 2)
   + cos(radians(plat)) * cos(radians(lat)) * pow(sin((radians(lon) - radians(plon)) / 2), 2)))) AS distance_km,
   (epoch(date_time) - epoch(prev_date_time)) / 3600.0 AS h
  FROM o WHERE prev_date_time < date_time)
SELECT user_id, source_file, line_no, date_time, prev_date_time, distance_km, distance_km / h AS speed_kmh
FROM d WHERE distance_km / h > 500
