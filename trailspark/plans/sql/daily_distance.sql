SELECT user_id, CAST(date_time AS DATE) AS day, coalesce(sum(segment_km), 0.0) AS distance_km,
  count(DISTINCT activity_line_no) AS activities
FROM seg GROUP BY 1, 2
