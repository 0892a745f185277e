SELECT DISTINCT user_id FROM acts WHERE lower(transportation_mode) = 'taxi'
