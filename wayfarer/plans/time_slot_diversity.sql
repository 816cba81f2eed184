WITH q AS (SELECT DISTINCT * FROM (SELECT *, false AS is_test FROM trip_queries_train UNION ALL SELECT *, true AS is_test FROM trip_queries_test))
SELECT CAST(hour(req_time) AS INTEGER) AS hour, CAST(isodow(req_time) - 1 AS INTEGER) AS weekday,
 count(DISTINCT o) AS weekday_hour_o_cnt, count(DISTINCT d) AS weekday_hour_d_cnt, count(DISTINCT coalesce(pid, -1)) AS weekday_hour_pid_cnt
FROM q GROUP BY 1, 2
