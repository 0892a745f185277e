SELECT lower(transportation_mode) AS transportation_mode, CAST(hour(start_date_time) AS INTEGER) AS hour, count(*) AS activity_count FROM acts GROUP BY 1, 2
