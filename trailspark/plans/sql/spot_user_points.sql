SELECT s.spot_id, t.user_id, count(*) AS point_count, min(t.date_time) AS first_seen, max(t.date_time) AS last_seen
FROM spots s JOIN tp t ON abs(t.lat - s.lat) <= coalesce(s.tol_deg, 0.001) AND abs(t.lon - s.lon) <= coalesce(s.tol_deg, 0.001) GROUP BY 1, 2
