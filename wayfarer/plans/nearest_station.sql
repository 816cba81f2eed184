WITH q AS (SELECT DISTINCT * FROM (SELECT *, false AS is_test FROM trip_queries_train UNION ALL SELECT *, true AS is_test FROM trip_queries_test)),
st AS (SELECT city, regexp_replace(json_extract_string(s, '$.n'), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g') AS station_name, (CASE WHEN len(string_split(json_extract_string(s, '$.sl'), ',')) = 2 THEN TRY_CAST(trim(string_split(json_extract_string(s, '$.sl'), ',')[1]) AS DOUBLE) END) AS gx, (CASE WHEN len(string_split(json_extract_string(s, '$.sl'), ',')) = 2 THEN TRY_CAST(trim(string_split(json_extract_string(s, '$.sl'), ',')[2]) AS DOUBLE) END) AS gy FROM (SELECT city, unnest(json_extract(l, '$.st[*]')) AS s FROM (SELECT city, unnest(json_extract(doc, '$.l[*]')) AS l FROM subway_lines))),
offsets AS (
  -- Metres east and north by which the GCJ-02 datum moves a point; x and y are degrees from 105 E, 35 N.
  SELECT *,
    300 + x + 2 * y + 0.1 * x * (x + y) + 0.1 * sqrt(abs(x)) + 2 / 3.0 * (
      20 * sin(6 * pi() * x) + 20 * sin(2 * pi() * x) + 20 * sin(pi() * x) + 40 * sin(pi() * x / 3)
      + 150 * sin(pi() * x / 12) + 300 * sin(pi() * x / 30)) AS east,
    -100 + 2 * x + 3 * y + 0.2 * y * y + 0.1 * x * y + 0.2 * sqrt(abs(x)) + 2 / 3.0 * (
      20 * sin(6 * pi() * x) + 20 * sin(2 * pi() * x) + 20 * sin(pi() * y) + 40 * sin(pi() * y / 3)
      + 160 * sin(pi() * y / 12) + 320 * sin(pi() * y / 30)) AS north
  FROM (SELECT *, gx - 105 AS x, gy - 35 AS y FROM st)),
radii AS (
  -- Radii of curvature of the Krasovsky ellipsoid at the point's latitude, in metres.
  SELECT *, 6378245 / sqrt(flat) AS prime_vertical, 6378245 * (1 - 0.00669342162296594323) / pow(flat, 1.5) AS meridian
  FROM (SELECT *, 1 - 0.00669342162296594323 * pow(sin(radians(gy)), 2) AS flat FROM offsets)),
conv AS (
  SELECT city, station_name,
    gx - degrees(east / (prime_vertical * cos(radians(gy)))) AS station_longitude,
    gy - degrees(north / meridian) AS station_latitude
  FROM radii),
ms AS (SELECT DISTINCT station_longitude AS sx, station_latitude AS sy FROM conv WHERE city = 'metro_a' AND station_longitude IS NOT NULL AND station_latitude IS NOT NULL),
pts AS (SELECT p, (CASE WHEN len(string_split(p, ',')) = 2 THEN TRY_CAST(trim(string_split(p, ',')[1]) AS DOUBLE) END) AS x, (CASE WHEN len(string_split(p, ',')) = 2 THEN TRY_CAST(trim(string_split(p, ',')[2]) AS DOUBLE) END) AS y FROM (SELECT DISTINCT o AS p FROM q UNION SELECT DISTINCT d FROM q) WHERE p IS NOT NULL),
nd AS (SELECT p, min(abs(x - sx) + abs(y - sy)) AS dis FROM pts, ms WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY p)
SELECT q.sid, a.dis AS o_nearest_dis, b.dis AS d_nearest_dis FROM q LEFT JOIN nd a ON a.p = q.o LEFT JOIN nd b ON b.p = q.d
