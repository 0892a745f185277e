SELECT l.file_path, l.user_dir, CAST(l.uploads AS INTEGER) AS uploads, CAST(l.newline_count AS INTEGER) AS newline_count,
  contains(l.content, chr(13) || chr(10)) AS crlf, l.newline_count > 2506 AS skipped,
  CAST(coalesce(c.p, 0) AS INTEGER) AS point_lines, CAST(coalesce(c.m, 0) AS INTEGER) AS malformed_lines,
  CAST(coalesce(c.b, 0) AS INTEGER) AS blank_lines, c.first_time, c.last_time
FROM latest l LEFT JOIN (
  SELECT file_path, count(*) FILTER (WHERE kind = 'point') AS p, count(*) FILTER (WHERE kind = 'malformed') AS m,
    count(*) FILTER (WHERE kind = 'blank') AS b,
    min(date_time) FILTER (WHERE kind = 'point') AS first_time, max(date_time) FILTER (WHERE kind = 'point') AS last_time
  FROM pclass GROUP BY file_path) c ON c.file_path = l.file_path
