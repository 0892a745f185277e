SELECT CAST(avg(c) AS DOUBLE) AS avg_activities FROM (SELECT count(*) AS c FROM acts GROUP BY user_id)
