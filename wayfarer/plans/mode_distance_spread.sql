WITH q AS (SELECT DISTINCT * FROM (SELECT *, false AS is_test FROM trip_queries_train UNION ALL SELECT *, true AS is_test FROM trip_queries_test)),
pl AS (SELECT DISTINCT sid, plans FROM (SELECT sid, plans FROM trip_plans_train UNION ALL SELECT sid, plans FROM trip_plans_test)),
pr AS (SELECT sid, CAST(i AS INTEGER) AS planid, TRY_CAST(json_extract_string(plans, '$[' || i || '].distance') AS BIGINT) AS distance, TRY_CAST(json_extract_string(plans, '$[' || i || '].price') AS BIGINT) AS price, TRY_CAST(json_extract_string(plans, '$[' || i || '].eta') AS BIGINT) AS eta, TRY_CAST(json_extract_string(plans, '$[' || i || '].transport_mode') AS INTEGER) AS transport_mode FROM (SELECT sid, plans, unnest(range(CAST(json_array_length(plans) AS BIGINT))) AS i FROM pl WHERE plans IS NOT NULL AND json_valid(plans) AND json_type(plans) = 'ARRAY')),
ctx AS (SELECT pr.*, q.pid, q.o, q.d, q.req_time, CAST(hour(q.req_time) AS INTEGER) AS hour, CAST(isodow(q.req_time) - 1 AS INTEGER) AS weekday, CAST(q.req_time AS DATE) AS req_date, date_trunc('hour', q.req_time) AS req_hour FROM pr JOIN q USING (sid)),
sp AS (SELECT sid, pid, o, d, req_time, CAST(hour(req_time) AS INTEGER) AS hour, CAST(isodow(req_time) - 1 AS INTEGER) AS weekday, CAST(req_time AS DATE) AS req_date, date_trunc('hour', req_time) AS req_hour FROM q WHERE sid IN (SELECT sid FROM pr)),
a AS (SELECT o, d, hour, weekday, stddev_samp(CAST(distance AS DOUBLE)) FILTER (WHERE transport_mode = 1) AS od_hour_weekday_mode_1_dist_std, stddev_samp(CAST(distance AS DOUBLE)) FILTER (WHERE transport_mode = 2) AS od_hour_weekday_mode_2_dist_std, stddev_samp(CAST(distance AS DOUBLE)) FILTER (WHERE transport_mode = 3) AS od_hour_weekday_mode_3_dist_std, stddev_samp(CAST(distance AS DOUBLE)) FILTER (WHERE transport_mode = 4) AS od_hour_weekday_mode_4_dist_std, stddev_samp(CAST(distance AS DOUBLE)) FILTER (WHERE transport_mode = 5) AS od_hour_weekday_mode_5_dist_std, stddev_samp(CAST(distance AS DOUBLE)) FILTER (WHERE transport_mode = 6) AS od_hour_weekday_mode_6_dist_std, stddev_samp(CAST(distance AS DOUBLE)) FILTER (WHERE transport_mode = 7) AS od_hour_weekday_mode_7_dist_std, stddev_samp(CAST(distance AS DOUBLE)) FILTER (WHERE transport_mode = 8) AS od_hour_weekday_mode_8_dist_std, stddev_samp(CAST(distance AS DOUBLE)) FILTER (WHERE transport_mode = 9) AS od_hour_weekday_mode_9_dist_std, stddev_samp(CAST(distance AS DOUBLE)) FILTER (WHERE transport_mode = 10) AS od_hour_weekday_mode_10_dist_std, stddev_samp(CAST(distance AS DOUBLE)) FILTER (WHERE transport_mode = 11) AS od_hour_weekday_mode_11_dist_std FROM ctx WHERE o IS NOT NULL AND d IS NOT NULL AND hour IS NOT NULL AND weekday IS NOT NULL GROUP BY o, d, hour, weekday),
b AS (SELECT o, d, hour, stddev_samp(CAST(distance AS DOUBLE)) FILTER (WHERE transport_mode = 1) AS od_hour_mode_1_dist_std, stddev_samp(CAST(distance AS DOUBLE)) FILTER (WHERE transport_mode = 2) AS od_hour_mode_2_dist_std, stddev_samp(CAST(distance AS DOUBLE)) FILTER (WHERE transport_mode = 3) AS od_hour_mode_3_dist_std, stddev_samp(CAST(distance AS DOUBLE)) FILTER (WHERE transport_mode = 4) AS od_hour_mode_4_dist_std, stddev_samp(CAST(distance AS DOUBLE)) FILTER (WHERE transport_mode = 5) AS od_hour_mode_5_dist_std, stddev_samp(CAST(distance AS DOUBLE)) FILTER (WHERE transport_mode = 6) AS od_hour_mode_6_dist_std, stddev_samp(CAST(distance AS DOUBLE)) FILTER (WHERE transport_mode = 7) AS od_hour_mode_7_dist_std, stddev_samp(CAST(distance AS DOUBLE)) FILTER (WHERE transport_mode = 8) AS od_hour_mode_8_dist_std, stddev_samp(CAST(distance AS DOUBLE)) FILTER (WHERE transport_mode = 9) AS od_hour_mode_9_dist_std, stddev_samp(CAST(distance AS DOUBLE)) FILTER (WHERE transport_mode = 10) AS od_hour_mode_10_dist_std, stddev_samp(CAST(distance AS DOUBLE)) FILTER (WHERE transport_mode = 11) AS od_hour_mode_11_dist_std FROM ctx WHERE o IS NOT NULL AND d IS NOT NULL AND hour IS NOT NULL GROUP BY o, d, hour)
SELECT sp.sid, od_hour_weekday_mode_1_dist_std, od_hour_weekday_mode_2_dist_std, od_hour_weekday_mode_3_dist_std, od_hour_weekday_mode_4_dist_std, od_hour_weekday_mode_5_dist_std, od_hour_weekday_mode_6_dist_std, od_hour_weekday_mode_7_dist_std, od_hour_weekday_mode_8_dist_std, od_hour_weekday_mode_9_dist_std, od_hour_weekday_mode_10_dist_std, od_hour_weekday_mode_11_dist_std, od_hour_mode_1_dist_std, od_hour_mode_2_dist_std, od_hour_mode_3_dist_std, od_hour_mode_4_dist_std, od_hour_mode_5_dist_std, od_hour_mode_6_dist_std, od_hour_mode_7_dist_std, od_hour_mode_8_dist_std, od_hour_mode_9_dist_std, od_hour_mode_10_dist_std, od_hour_mode_11_dist_std FROM sp LEFT JOIN a USING (o, d, hour, weekday) LEFT JOIN b USING (o, d, hour)
