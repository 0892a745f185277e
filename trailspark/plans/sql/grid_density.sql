SELECT CAST(floor(lat * 100) AS INTEGER) AS cell_lat, CAST(floor(lon * 100) AS INTEGER) AS cell_lon,
  count(*) AS point_count, count(DISTINCT user_id) AS user_count FROM tp GROUP BY 1, 2
