SELECT user_id, date_time, lat, lon, altitude, count(*) AS copies FROM tp
GROUP BY 1, 2, 3, 4, 5 HAVING count(*) >= 2
