WITH q AS (SELECT DISTINCT * FROM (SELECT *, false AS is_test FROM trip_queries_train UNION ALL SELECT *, true AS is_test FROM trip_queries_test)),
pl AS (SELECT DISTINCT sid, plans FROM (SELECT sid, plans FROM trip_plans_train UNION ALL SELECT sid, plans FROM trip_plans_test)),
pr AS (SELECT sid, CAST(i AS INTEGER) AS planid, TRY_CAST(json_extract_string(plans, '$[' || i || '].distance') AS BIGINT) AS distance, TRY_CAST(json_extract_string(plans, '$[' || i || '].price') AS BIGINT) AS price, TRY_CAST(json_extract_string(plans, '$[' || i || '].eta') AS BIGINT) AS eta, TRY_CAST(json_extract_string(plans, '$[' || i || '].transport_mode') AS INTEGER) AS transport_mode FROM (SELECT sid, plans, unnest(range(CAST(json_array_length(plans) AS BIGINT))) AS i FROM pl WHERE plans IS NOT NULL AND json_valid(plans) AND json_type(plans) = 'ARRAY')),
ctx AS (SELECT pr.*, q.pid, q.o, q.d, q.req_time, CAST(hour(q.req_time) AS INTEGER) AS hour, CAST(isodow(q.req_time) - 1 AS INTEGER) AS weekday, CAST(q.req_time AS DATE) AS req_date, date_trunc('hour', q.req_time) AS req_hour FROM pr JOIN q USING (sid)),
co AS (SELECT o, count(*) FILTER (WHERE transport_mode = 1) AS o_mode_1_cnt, count(*) FILTER (WHERE transport_mode = 2) AS o_mode_2_cnt, count(*) FILTER (WHERE transport_mode = 3) AS o_mode_3_cnt, count(*) FILTER (WHERE transport_mode = 4) AS o_mode_4_cnt, count(*) FILTER (WHERE transport_mode = 5) AS o_mode_5_cnt, count(*) FILTER (WHERE transport_mode = 6) AS o_mode_6_cnt, count(*) FILTER (WHERE transport_mode = 7) AS o_mode_7_cnt, count(*) FILTER (WHERE transport_mode = 8) AS o_mode_8_cnt, count(*) FILTER (WHERE transport_mode = 9) AS o_mode_9_cnt, count(*) FILTER (WHERE transport_mode = 10) AS o_mode_10_cnt, count(*) FILTER (WHERE transport_mode = 11) AS o_mode_11_cnt FROM ctx WHERE o IS NOT NULL GROUP BY o),
cd AS (SELECT d, count(*) FILTER (WHERE transport_mode = 1) AS d_mode_1_cnt, count(*) FILTER (WHERE transport_mode = 2) AS d_mode_2_cnt, count(*) FILTER (WHERE transport_mode = 3) AS d_mode_3_cnt, count(*) FILTER (WHERE transport_mode = 4) AS d_mode_4_cnt, count(*) FILTER (WHERE transport_mode = 5) AS d_mode_5_cnt, count(*) FILTER (WHERE transport_mode = 6) AS d_mode_6_cnt, count(*) FILTER (WHERE transport_mode = 7) AS d_mode_7_cnt, count(*) FILTER (WHERE transport_mode = 8) AS d_mode_8_cnt, count(*) FILTER (WHERE transport_mode = 9) AS d_mode_9_cnt, count(*) FILTER (WHERE transport_mode = 10) AS d_mode_10_cnt, count(*) FILTER (WHERE transport_mode = 11) AS d_mode_11_cnt FROM ctx WHERE d IS NOT NULL GROUP BY d),
cod AS (SELECT o, d, count(*) FILTER (WHERE transport_mode = 1) AS od_mode_1_cnt, count(*) FILTER (WHERE transport_mode = 2) AS od_mode_2_cnt, count(*) FILTER (WHERE transport_mode = 3) AS od_mode_3_cnt, count(*) FILTER (WHERE transport_mode = 4) AS od_mode_4_cnt, count(*) FILTER (WHERE transport_mode = 5) AS od_mode_5_cnt, count(*) FILTER (WHERE transport_mode = 6) AS od_mode_6_cnt, count(*) FILTER (WHERE transport_mode = 7) AS od_mode_7_cnt, count(*) FILTER (WHERE transport_mode = 8) AS od_mode_8_cnt, count(*) FILTER (WHERE transport_mode = 9) AS od_mode_9_cnt, count(*) FILTER (WHERE transport_mode = 10) AS od_mode_10_cnt, count(*) FILTER (WHERE transport_mode = 11) AS od_mode_11_cnt FROM ctx WHERE o IS NOT NULL AND d IS NOT NULL GROUP BY o, d)
SELECT q.sid, o_mode_1_cnt, o_mode_2_cnt, o_mode_3_cnt, o_mode_4_cnt, o_mode_5_cnt, o_mode_6_cnt, o_mode_7_cnt, o_mode_8_cnt, o_mode_9_cnt, o_mode_10_cnt, o_mode_11_cnt, d_mode_1_cnt, d_mode_2_cnt, d_mode_3_cnt, d_mode_4_cnt, d_mode_5_cnt, d_mode_6_cnt, d_mode_7_cnt, d_mode_8_cnt, d_mode_9_cnt, d_mode_10_cnt, d_mode_11_cnt, od_mode_1_cnt, od_mode_2_cnt, od_mode_3_cnt, od_mode_4_cnt, od_mode_5_cnt, od_mode_6_cnt, od_mode_7_cnt, od_mode_8_cnt, od_mode_9_cnt, od_mode_10_cnt, od_mode_11_cnt FROM q LEFT JOIN co USING (o) LEFT JOIN cd USING (d) LEFT JOIN cod USING (o, d)
