, positions AS (
  SELECT user_id, date_time, lat, lon FROM tp
  UNION ALL
  SELECT user_dir, fix_time, lat, lon FROM day_logs WHERE user_dir IN (SELECT user_dir FROM user_dirs)
),
seen AS (
  SELECT DISTINCT user_id, time_bucket(INTERVAL 5 MINUTE, date_time) AS slot,
    floor(lat * 500) AS cy, floor(lon * 500) AS cx
  FROM positions
)
SELECT a.user_id AS user_a, b.user_id AS user_b, CAST(a.slot AS DATE) AS day, count(DISTINCT a.slot) AS slots,
  count(DISTINCT (a.cy, a.cx)) AS cells, min(a.slot) AS first_slot, max(a.slot) AS last_slot
FROM seen a JOIN seen b ON a.slot = b.slot AND a.cy = b.cy AND a.cx = b.cx AND a.user_id < b.user_id
GROUP BY ALL HAVING slots >= 6 AND cells >= 5
