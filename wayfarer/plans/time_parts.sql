WITH q AS (SELECT DISTINCT * FROM (SELECT *, false AS is_test FROM trip_queries_train UNION ALL SELECT *, true AS is_test FROM trip_queries_test))
SELECT sid, CAST(isodow(req_time) - 1 AS INTEGER) AS weekday, CAST(day(req_time) AS INTEGER) AS day, CAST(hour(req_time) AS INTEGER) AS hour FROM q
