SELECT lower(transportation_mode) AS transportation_mode, count(*) AS activity_count FROM acts GROUP BY 1
