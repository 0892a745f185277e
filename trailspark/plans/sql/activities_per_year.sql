SELECT CAST(year(start_date_time) AS INTEGER) AS year, count(*) AS activity_count FROM acts GROUP BY 1
