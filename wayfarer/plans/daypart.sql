WITH q AS (SELECT DISTINCT * FROM (SELECT *, false AS is_test FROM trip_queries_train UNION ALL SELECT *, true AS is_test FROM trip_queries_test))
SELECT sid, CAST(CASE WHEN isodow(req_time) = 7 THEN 0 ELSE isodow(req_time) - 1 END AS VARCHAR) || '_' ||
 CAST(CASE WHEN hour(req_time) BETWEEN 8 AND 17 THEN hour(req_time) WHEN hour(req_time) BETWEEN 18 AND 20 THEN 1
      WHEN hour(req_time) BETWEEN 6 AND 7 THEN 2 ELSE 0 END AS VARCHAR) AS daypart FROM q
