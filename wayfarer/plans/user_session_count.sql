WITH q AS (SELECT DISTINCT * FROM (SELECT *, false AS is_test FROM trip_queries_train UNION ALL SELECT *, true AS is_test FROM trip_queries_test))
SELECT pid, CASE WHEN pid IS NULL THEN 0 ELSE count(*) END AS sid_count FROM q GROUP BY pid
