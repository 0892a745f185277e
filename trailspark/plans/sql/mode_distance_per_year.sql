SELECT CAST(year(a.start_date_time) AS INTEGER) AS year, a.mode AS transportation_mode,
  coalesce(sum(s.segment_km), 0.0) AS distance_km, count(DISTINCT s.activity_line_no || '/' || s.user_id) AS activities
FROM seg s JOIN amode a USING (user_id, activity_line_no) GROUP BY 1, 2
