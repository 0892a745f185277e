SELECT s.user_id, a.mode AS transportation_mode, coalesce(sum(s.segment_km), 0.0) AS distance_km
FROM seg s JOIN amode a USING (user_id, activity_line_no) GROUP BY 1, 2
