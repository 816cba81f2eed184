WITH q AS (SELECT DISTINCT * FROM (SELECT *, false AS is_test FROM trip_queries_train UNION ALL SELECT *, true AS is_test FROM trip_queries_test)),
pl AS (SELECT DISTINCT sid, plans FROM (SELECT sid, plans FROM trip_plans_train UNION ALL SELECT sid, plans FROM trip_plans_test)),
pr AS (SELECT sid, CAST(i AS INTEGER) AS planid, TRY_CAST(json_extract_string(plans, '$[' || i || '].distance') AS BIGINT) AS distance, TRY_CAST(json_extract_string(plans, '$[' || i || '].price') AS BIGINT) AS price, TRY_CAST(json_extract_string(plans, '$[' || i || '].eta') AS BIGINT) AS eta, TRY_CAST(json_extract_string(plans, '$[' || i || '].transport_mode') AS INTEGER) AS transport_mode FROM (SELECT sid, plans, unnest(range(CAST(json_array_length(plans) AS BIGINT))) AS i FROM pl WHERE plans IS NOT NULL AND json_valid(plans) AND json_type(plans) = 'ARRAY')),
ctx AS (SELECT pr.*, q.pid, q.o, q.d, q.req_time, CAST(hour(q.req_time) AS INTEGER) AS hour, CAST(isodow(q.req_time) - 1 AS INTEGER) AS weekday, CAST(q.req_time AS DATE) AS req_date, date_trunc('hour', q.req_time) AS req_hour FROM pr JOIN q USING (sid)),
sp AS (SELECT sid, pid, o, d, req_time, CAST(hour(req_time) AS INTEGER) AS hour, CAST(isodow(req_time) - 1 AS INTEGER) AS weekday, CAST(req_time AS DATE) AS req_date, date_trunc('hour', req_time) AS req_hour FROM q WHERE sid IN (SELECT sid FROM pr)),
a AS (SELECT o, min(hour) AS o_hour_min, max(hour) AS o_hour_max FROM ctx WHERE o IS NOT NULL GROUP BY o),
b AS (SELECT d, min(hour) AS d_hour_min, max(hour) AS d_hour_max FROM ctx WHERE d IS NOT NULL GROUP BY d)
SELECT sid, o_hour_min, o_hour_max, d_hour_min, d_hour_max FROM sp LEFT JOIN a USING (o) LEFT JOIN b USING (d)
