SELECT CAST(row_number() OVER (ORDER BY distance_km DESC, user_id) AS INTEGER) AS rank, user_id, distance_km
FROM (SELECT s.user_id, coalesce(sum(s.segment_km), 0.0) AS distance_km
      FROM seg s JOIN amode a USING (user_id, activity_line_no) WHERE a.mode = 'walk' GROUP BY 1)
QUALIFY rank <= 20
