WITH q AS (SELECT DISTINCT * FROM (SELECT *, false AS is_test FROM trip_queries_train UNION ALL SELECT *, true AS is_test FROM trip_queries_test)),
pl AS (SELECT DISTINCT sid, plans FROM (SELECT sid, plans FROM trip_plans_train UNION ALL SELECT sid, plans FROM trip_plans_test)),
pr AS (SELECT sid, CAST(i AS INTEGER) AS planid, TRY_CAST(json_extract_string(plans, '$[' || i || '].distance') AS BIGINT) AS distance, TRY_CAST(json_extract_string(plans, '$[' || i || '].price') AS BIGINT) AS price, TRY_CAST(json_extract_string(plans, '$[' || i || '].eta') AS BIGINT) AS eta, TRY_CAST(json_extract_string(plans, '$[' || i || '].transport_mode') AS INTEGER) AS transport_mode FROM (SELECT sid, plans, unnest(range(CAST(json_array_length(plans) AS BIGINT))) AS i FROM pl WHERE plans IS NOT NULL AND json_valid(plans) AND json_type(plans) = 'ARRAY')),
ctx AS (SELECT pr.*, q.pid, q.o, q.d, q.req_time, CAST(hour(q.req_time) AS INTEGER) AS hour, CAST(isodow(q.req_time) - 1 AS INTEGER) AS weekday, CAST(q.req_time AS DATE) AS req_date, date_trunc('hour', q.req_time) AS req_hour FROM pr JOIN q USING (sid)),
sp AS (SELECT sid, pid, o, d, req_time, CAST(hour(req_time) AS INTEGER) AS hour, CAST(isodow(req_time) - 1 AS INTEGER) AS weekday, CAST(req_time AS DATE) AS req_date, date_trunc('hour', req_time) AS req_hour FROM q WHERE sid IN (SELECT sid FROM pr)),
pool AS (SELECT DISTINCT p, (CASE WHEN len(string_split(p, ',')) = 2 THEN TRY_CAST(trim(string_split(p, ',')[1]) AS DOUBLE) END) AS x, (CASE WHEN len(string_split(p, ',')) = 2 THEN TRY_CAST(trim(string_split(p, ',')[2]) AS DOUBLE) END) AS y FROM (SELECT o AS p FROM ctx UNION ALL SELECT d FROM ctx) WHERE p IS NOT NULL),
mc AS (SELECT avg(x) AS mx, avg(y) AS my FROM pool),
mx AS (SELECT x AS ux FROM pool WHERE x IS NOT NULL GROUP BY x ORDER BY count(*) DESC, x LIMIT 1),
my AS (SELECT y AS uy FROM pool WHERE y IS NOT NULL GROUP BY y ORDER BY count(*) DESC, y LIMIT 1)
SELECT sid, abs((CASE WHEN len(string_split(o, ',')) = 2 THEN TRY_CAST(trim(string_split(o, ',')[1]) AS DOUBLE) END) - mx) + abs((CASE WHEN len(string_split(o, ',')) = 2 THEN TRY_CAST(trim(string_split(o, ',')[2]) AS DOUBLE) END) - my) AS o_main_centroid_mean_dis, abs((CASE WHEN len(string_split(o, ',')) = 2 THEN TRY_CAST(trim(string_split(o, ',')[1]) AS DOUBLE) END) - ux) + abs((CASE WHEN len(string_split(o, ',')) = 2 THEN TRY_CAST(trim(string_split(o, ',')[2]) AS DOUBLE) END) - uy) AS o_main_centroid_mode_dis,
 abs((CASE WHEN len(string_split(d, ',')) = 2 THEN TRY_CAST(trim(string_split(d, ',')[1]) AS DOUBLE) END) - mx) + abs((CASE WHEN len(string_split(d, ',')) = 2 THEN TRY_CAST(trim(string_split(d, ',')[2]) AS DOUBLE) END) - my) AS d_main_centroid_mean_dis, abs((CASE WHEN len(string_split(d, ',')) = 2 THEN TRY_CAST(trim(string_split(d, ',')[1]) AS DOUBLE) END) - ux) + abs((CASE WHEN len(string_split(d, ',')) = 2 THEN TRY_CAST(trim(string_split(d, ',')[2]) AS DOUBLE) END) - uy) AS d_main_centroid_mode_dis
FROM sp, mc, mx, my
