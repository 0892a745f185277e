, ms AS (SELECT s.*, a.mode, (epoch(s.date_time) - epoch(s.prev_date_time)) / 3600.0 AS hours
  FROM seg s JOIN amode a USING (user_id, activity_line_no)
  WHERE s.segment_km IS NOT NULL AND s.prev_date_time < s.date_time)
SELECT mode AS transportation_mode, count(*) AS segments, sum(segment_km) AS distance_km, sum(hours) AS hours,
  sum(segment_km) / sum(hours) AS avg_speed_kmh FROM ms GROUP BY 1
