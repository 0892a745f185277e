SELECT 'User' AS table_name, count(*) AS row_count FROM users
UNION ALL SELECT 'Activity', count(*) FROM acts
UNION ALL SELECT 'Trackpoint', count(*) FROM pts
