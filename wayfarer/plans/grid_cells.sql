WITH q AS (SELECT DISTINCT * FROM (SELECT *, false AS is_test FROM trip_queries_train UNION ALL SELECT *, true AS is_test FROM trip_queries_test)), c AS (SELECT sid, o, d, req_time, pid,
  CASE WHEN len(string_split(o, ',')) = 2 THEN TRY_CAST(trim(string_split(o, ',')[1]) AS DOUBLE) END AS o1,
  CASE WHEN len(string_split(o, ',')) = 2 THEN TRY_CAST(trim(string_split(o, ',')[2]) AS DOUBLE) END AS o2,
  CASE WHEN len(string_split(d, ',')) = 2 THEN TRY_CAST(trim(string_split(d, ',')[1]) AS DOUBLE) END AS d1,
  CASE WHEN len(string_split(d, ',')) = 2 THEN TRY_CAST(trim(string_split(d, ',')[2]) AS DOUBLE) END AS d2
  FROM q)
SELECT sid, CAST(trunc(100.0 * o1) AS INTEGER) AS o1_cell, CAST(trunc(100.0 * o2) AS INTEGER) AS o2_cell,
 CAST(trunc(100.0 * d1) AS INTEGER) AS d1_cell, CAST(trunc(100.0 * d2) AS INTEGER) AS d2_cell FROM c
