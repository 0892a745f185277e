-- Shared definitions: the load written the plain way, as a relational
-- statement of what the Spark jobs compute. Tables are the landing tables.
ws AS (SELECT ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS chars),
users AS (
  SELECT d.user_dir AS id,
         EXISTS (SELECT 1 FROM labeled_id_lines l
                 WHERE (CASE WHEN suffix(l.id_line, chr(13))
                             THEN left(l.id_line, length(l.id_line) - 1)
                             ELSE l.id_line END) = d.user_dir) AS has_labels
  FROM user_dirs d
),
lab AS (
  SELECT user_dir, line_no, any_value(line) AS line
  FROM label_lines
  WHERE user_dir IN (SELECT id FROM users WHERE has_labels)
  GROUP BY user_dir, line_no
),
labf AS (
  SELECT user_dir, line_no, line, txt, string_split(txt, chr(9)) AS f
  FROM (SELECT *, trim(line, (SELECT chars FROM ws)) AS txt FROM lab)
  WHERE line_no <> 1 AND txt <> ''
),
labv AS (
  SELECT *,
    CASE WHEN regexp_full_match(f[1], '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(f[1], '%Y/%m/%d %H:%M:%S') END AS s,
    CASE WHEN regexp_full_match(f[2], '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(f[2], '%Y/%m/%d %H:%M:%S') END AS e
  FROM labf
),
acts AS (
  SELECT user_dir AS user_id, line_no, f[3] AS transportation_mode,
         s AS start_date_time, e AS end_date_time
  FROM labv WHERE len(f) >= 3 AND s IS NOT NULL AND e IS NOT NULL
),
upl AS (
  SELECT * FROM plt_files WHERE user_dir IN (SELECT user_dir FROM user_dirs)
),
latest AS (
  SELECT u.file_path, u.user_dir, u.content, k.uploads,
         length(u.content) - length(replace(u.content, chr(10), '')) AS newline_count
  FROM upl u
  JOIN (SELECT file_path, max(modified_at) AS latest_at, count(*) AS uploads
        FROM upl GROUP BY file_path) k
    ON u.file_path = k.file_path AND u.modified_at = k.latest_at
  QUALIFY row_number() OVER (PARTITION BY u.file_path) = 1
),
flines AS (
  SELECT file_path, user_dir, newline_count,
         unnest(generate_series(1, len(parts))) AS line_no, unnest(parts) AS line
  FROM (SELECT *, CASE WHEN content = '' THEN []::VARCHAR[]
                       ELSE string_split(CASE WHEN suffix(content, chr(10))
                                              THEN left(content, length(content) - 1)
                                              ELSE content END, chr(10)) END AS parts
        FROM latest)
),
pclass AS (
  SELECT *,
    CASE WHEN txt = '' THEN 'blank'
         WHEN len(f) >= 7 AND lat IS NOT NULL AND lon IS NOT NULL AND altitude IS NOT NULL
              AND date_days IS NOT NULL AND date_time IS NOT NULL THEN 'point'
         ELSE 'malformed' END AS kind
  FROM (
    SELECT *,
      CASE WHEN regexp_full_match(f[1], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(f[1] AS DOUBLE) END AS lat,
      CASE WHEN regexp_full_match(f[2], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(f[2] AS DOUBLE) END AS lon,
      CASE WHEN regexp_full_match(f[4], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(trunc(TRY_CAST(f[4] AS DOUBLE)) AS INTEGER) END AS altitude,
      CASE WHEN regexp_full_match(f[5], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(f[5] AS DOUBLE) END AS date_days,
      CASE WHEN regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                AND regexp_full_match(f[7], '[0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN try_strptime(f[6] || ' ' || f[7], '%Y-%m-%d %H:%M:%S') END AS date_time
    FROM (SELECT *, string_split(txt, ',') AS f
          FROM (SELECT *, trim(line, (SELECT chars FROM ws)) AS txt FROM flines
                WHERE line_no > 6))
  )
),
pts AS (
  SELECT user_dir AS user_id, file_path AS source_file, CAST(line_no AS INTEGER) AS line_no,
         lat, lon, altitude, date_days, date_time
  FROM pclass WHERE kind = 'point' AND newline_count <= 2506
),
cand AS (
  SELECT p.source_file, p.line_no, a.line_no AS aln,
         row_number() OVER (PARTITION BY p.source_file, p.line_no
                            ORDER BY a.start_date_time, a.line_no) AS rn
  FROM pts p JOIN acts a
    ON a.user_id = p.user_id AND a.start_date_time <= p.date_time
   AND p.date_time < a.end_date_time
),
tp AS (
  SELECT p.*, c.aln AS activity_line_no
  FROM pts p LEFT JOIN cand c
    ON c.source_file = p.source_file AND c.line_no = p.line_no AND c.rn = 1
),
lt AS (SELECT * FROM tp WHERE activity_line_no IS NOT NULL),
amode AS (
  SELECT user_id, line_no AS activity_line_no, lower(transportation_mode) AS mode,
         start_date_time FROM acts
),
seg AS (
  SELECT *,
    CASE WHEN prev_aln = activity_line_no THEN
      2 * 6371.0 * asin(least(1.0, sqrt(
        pow(sin((radians(lat) - radians(prev_lat)) / 2), 2)
        + cos(radians(prev_lat)) * cos(radians(lat))
          * pow(sin((radians(lon) - radians(prev_lon)) / 2), 2)))) END AS segment_km,
    CASE WHEN prev_aln = activity_line_no THEN prev_time END AS prev_date_time
  FROM (
    SELECT *,
      lag(activity_line_no) OVER w AS prev_aln, lag(lat) OVER w AS prev_lat,
      lag(lon) OVER w AS prev_lon, lag(date_time) OVER w AS prev_time
    FROM lt WINDOW w AS (PARTITION BY user_id ORDER BY date_time, source_file, line_no)
  )
)
