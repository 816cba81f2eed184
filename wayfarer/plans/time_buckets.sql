WITH q AS (SELECT DISTINCT * FROM (SELECT *, false AS is_test FROM trip_queries_train UNION ALL SELECT *, true AS is_test FROM trip_queries_test))
SELECT sid, CAST(req_time AS DATE) AS req_date, date_trunc('hour', req_time) AS req_hour,
 CAST(hour(req_time) * 60 + minute(req_time) AS INTEGER) AS req_minute FROM q
