, ya AS (SELECT CAST(year(start_date_time) AS INTEGER) AS year, count(*) AS c FROM acts GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1),
yh AS (SELECT CAST(year(start_date_time) AS INTEGER) AS year, CAST(sum(CAST(trunc((epoch(end_date_time) - epoch(start_date_time)) / 3600) AS BIGINT)) AS BIGINT) AS h FROM acts GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1)
SELECT ya.year AS activities_year, ya.c AS activity_count, yh.year AS hours_year, yh.h AS hours,
  ya.year = yh.year AS same_year FROM ya, yh
