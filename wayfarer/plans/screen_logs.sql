WITH requests AS (
  SELECT 'trip_queries_train' AS table_name, * FROM trip_queries_train UNION ALL SELECT 'trip_queries_test', * FROM trip_queries_test),
shown AS (
  SELECT 'trip_plans_train' AS table_name, sid, plans FROM trip_plans_train UNION ALL SELECT 'trip_plans_test', sid, plans FROM trip_plans_test),
logged AS (
  SELECT table_name, sid FROM requests UNION ALL SELECT table_name, sid FROM shown UNION ALL SELECT 'trip_choices', sid FROM trip_choices),
points AS (
  SELECT table_name, sid, 'bad_origin' AS problem, string_split(o, ',') AS part FROM requests
  UNION ALL SELECT table_name, sid, 'bad_destination', string_split(d, ',') FROM requests),
found AS (
  SELECT table_name, sid, problem FROM points
  WHERE part IS NULL OR len(part) <> 2 OR TRY_CAST(trim(part[1]) AS DOUBLE) IS NULL OR TRY_CAST(trim(part[2]) AS DOUBLE) IS NULL
  UNION SELECT table_name, sid, 'bad_plans' FROM shown
  WHERE plans IS NULL OR NOT json_valid(plans) OR json_type(CASE WHEN json_valid(plans) THEN plans END) <> 'ARRAY'
  UNION SELECT table_name, sid, 'no_request' FROM logged
  WHERE table_name NOT LIKE 'trip_queries%' AND NOT EXISTS (SELECT 1 FROM requests WHERE requests.sid = logged.sid)
  UNION SELECT table_name, sid, 'repeated' FROM logged GROUP BY table_name, sid HAVING count(*) > 1),
sizes AS (SELECT table_name, sid, count(*) AS n_rows FROM logged GROUP BY table_name, sid)
SELECT f.table_name, f.sid, f.problem, s.n_rows
FROM found f JOIN sizes s ON f.table_name = s.table_name AND f.sid IS NOT DISTINCT FROM s.sid
