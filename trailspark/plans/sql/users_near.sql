SELECT DISTINCT user_id FROM tp WHERE abs(lat - 39.916) <= 0.001 AND abs(lon - 116.397) <= 0.001
