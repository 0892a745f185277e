SELECT CAST(year(start_date_time) AS INTEGER) AS year, CAST(sum(CAST(trunc((epoch(end_date_time) - epoch(start_date_time)) / 3600) AS BIGINT)) AS BIGINT) AS hours FROM acts GROUP BY 1
