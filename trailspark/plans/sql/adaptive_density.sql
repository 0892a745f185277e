, inside AS (
  SELECT user_id, (lat + 90) / 180 AS y, (lon + 180) / 360 AS x FROM tp
  WHERE lat >= -90 AND lat < 90 AND lon >= -180 AND lon < 180
),
cells AS (
  SELECT CAST(n AS INTEGER) AS level, CAST(floor(y * 2 ** n) AS BIGINT) AS cell_row,
    CAST(floor(x * 2 ** n) AS BIGINT) AS cell_col, count(*) AS points, count(DISTINCT user_id) AS users
  FROM inside, range(21) levels(n) GROUP BY ALL
)
SELECT c.* FROM cells c LEFT JOIN cells p
  ON p.level = c.level - 1 AND p.cell_row = c.cell_row // 2 AND p.cell_col = c.cell_col // 2
WHERE (c.level = 0 OR p.points > 1000) AND (c.level = 20 OR c.points <= 1000)
