, firsts AS (
  SELECT * FROM tp QUALIFY row_number() OVER (PARTITION BY source_file, date_time ORDER BY line_no) = 1
),
near AS (
  SELECT *, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0, epoch(date_time) - epoch(lag(date_time) OVER w) AS s0,
    lead(lat) OVER w AS lat2, lead(lon) OVER w AS lon2, epoch(lead(date_time) OVER w) - epoch(date_time) AS s2
  FROM firsts WINDOW w AS (PARTITION BY source_file ORDER BY date_time, line_no)
),
speeds AS (
  SELECT *,
    2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(lat - lat0) / 2), 2)
      + cos(radians(lat0)) * cos(radians(lat)) * pow(sin(radians(lon - lon0) / 2), 2)))) / (s0 / 3600) AS to_it,
    2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(lat2 - lat) / 2), 2)
      + cos(radians(lat)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon) / 2), 2)))) / (s2 / 3600) AS from_it,
    2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(lat2 - lat0) / 2), 2)
      + cos(radians(lat0)) * cos(radians(lat2)) * pow(sin(radians(lon2 - lon0) / 2), 2)))) / ((s0 + s2) / 3600) AS past_it
  FROM near
)
SELECT source_file, line_no, user_id, activity_line_no, date_time, lat, lon, nullif(altitude, -777) AS altitude
FROM speeds WHERE NOT coalesce(to_it > 1200 AND from_it > 1200 AND past_it <= 1200, false)
