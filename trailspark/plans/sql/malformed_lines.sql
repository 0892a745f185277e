SELECT 'labels' AS kind, 'Data/' || user_dir || '/labels.txt' AS path, CAST(line_no AS BIGINT) AS line_no, line
FROM labv WHERE NOT (len(f) >= 3 AND s IS NOT NULL AND e IS NOT NULL)
UNION ALL
SELECT 'points', file_path, CAST(line_no AS BIGINT), line FROM pclass WHERE kind = 'malformed' AND newline_count <= 2506
