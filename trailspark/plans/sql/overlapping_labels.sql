, ok AS (SELECT * FROM acts WHERE start_date_time < end_date_time)
SELECT a.user_id, a.line_no AS line_no_a, b.line_no AS line_no_b,
  CAST(epoch(least(a.end_date_time, b.end_date_time)) - epoch(greatest(a.start_date_time, b.start_date_time)) AS BIGINT) AS overlap_seconds
FROM ok a JOIN ok b ON a.user_id = b.user_id AND a.line_no < b.line_no
 AND a.start_date_time < b.end_date_time AND b.start_date_time < a.end_date_time
