WITH q AS (SELECT DISTINCT * FROM (SELECT *, false AS is_test FROM trip_queries_train UNION ALL SELECT *, true AS is_test FROM trip_queries_test))
SELECT point, count(*) AS n_ends FROM (SELECT o AS point FROM q UNION ALL SELECT d FROM q) WHERE point IS NOT NULL GROUP BY point
