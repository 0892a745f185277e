SELECT s.spot_id, s.spot_name, count(DISTINCT t.user_id) AS user_count, count(t.user_id) AS point_count
FROM spots s LEFT JOIN tp t ON abs(t.lat - s.lat) <= coalesce(s.tol_deg, 0.001) AND abs(t.lon - s.lon) <= coalesce(s.tol_deg, 0.001) GROUP BY 1, 2
