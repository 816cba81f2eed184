WITH q AS (SELECT DISTINCT * FROM (SELECT *, false AS is_test FROM trip_queries_train UNION ALL SELECT *, true AS is_test FROM trip_queries_test))
SELECT o, d, count(*) AS n_sessions FROM q WHERE o IS NOT NULL AND d IS NOT NULL GROUP BY o, d
