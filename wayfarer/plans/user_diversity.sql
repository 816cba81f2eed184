WITH q AS (SELECT DISTINCT * FROM (SELECT *, false AS is_test FROM trip_queries_train UNION ALL SELECT *, true AS is_test FROM trip_queries_test))
SELECT pid, count(DISTINCT hour(req_time)) AS pid_nunique_hour, count(DISTINCT day(req_time)) AS pid_nunique_day,
 count(DISTINCT o) AS pid_nunique_o, count(DISTINCT d) AS pid_nunique_d,
 count(DISTINCT hour(req_time)) / nullif(count(DISTINCT day(req_time)), 0) AS pid_hour_per_day,
 count(DISTINCT o) / nullif(count(DISTINCT d), 0) AS pid_o_per_d
FROM q WHERE pid IS NOT NULL GROUP BY pid
