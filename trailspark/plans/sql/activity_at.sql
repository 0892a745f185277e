, c AS (SELECT p.probe_id, a.user_id, a.line_no, a.transportation_mode,
  row_number() OVER (PARTITION BY p.probe_id ORDER BY a.start_date_time, a.user_id, a.line_no) AS rn
  FROM time_probes p JOIN acts a ON (p.user_dir IS NULL OR a.user_id = p.user_dir)
   AND a.start_date_time <= p.probe_time AND p.probe_time <= a.end_date_time)
SELECT p.probe_id, c.user_id AS activity_user_id, c.line_no AS activity_line_no, c.transportation_mode
FROM time_probes p LEFT JOIN c ON c.probe_id = p.probe_id AND c.rn = 1
