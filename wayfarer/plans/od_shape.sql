WITH q AS (SELECT DISTINCT * FROM (SELECT *, false AS is_test FROM trip_queries_train UNION ALL SELECT *, true AS is_test FROM trip_queries_test)), c AS (SELECT sid, o, d, req_time, pid,
  CASE WHEN len(string_split(o, ',')) = 2 THEN TRY_CAST(trim(string_split(o, ',')[1]) AS DOUBLE) END AS o1,
  CASE WHEN len(string_split(o, ',')) = 2 THEN TRY_CAST(trim(string_split(o, ',')[2]) AS DOUBLE) END AS o2,
  CASE WHEN len(string_split(d, ',')) = 2 THEN TRY_CAST(trim(string_split(d, ',')[1]) AS DOUBLE) END AS d1,
  CASE WHEN len(string_split(d, ',')) = 2 THEN TRY_CAST(trim(string_split(d, ',')[2]) AS DOUBLE) END AS d2
  FROM q),
k AS (SELECT *, o1 IS NOT NULL AND o2 IS NOT NULL AND d1 IS NOT NULL AND d2 IS NOT NULL AS ok FROM c)
SELECT sid, CASE WHEN ok THEN CAST(o1 = d1 AS INTEGER) END AS o1_eq_d1, CASE WHEN ok THEN CAST(o2 = d2 AS INTEGER) END AS o2_eq_d2,
 CASE WHEN ok THEN CAST(o1 = d1 AND o2 = d2 AS INTEGER) END AS o_eq_d,
 CASE WHEN ok THEN abs(o1 - o2) END AS o1_minus_o2, CASE WHEN ok THEN abs(d1 - d2) END AS d1_minus_d2,
 CASE WHEN ok THEN abs(o1 - o2) * abs(d1 - d2) END AS od_area, CASE WHEN ok THEN abs(o1 - o2) / nullif(abs(d1 - d2), 0) END AS od_ratio
FROM k
