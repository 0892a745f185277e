SELECT user_id, count(*) AS activity_count FROM acts GROUP BY user_id
