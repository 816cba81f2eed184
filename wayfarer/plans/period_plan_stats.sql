WITH q AS (SELECT DISTINCT * FROM (SELECT *, false AS is_test FROM trip_queries_train UNION ALL SELECT *, true AS is_test FROM trip_queries_test)),
pl AS (SELECT DISTINCT sid, plans FROM (SELECT sid, plans FROM trip_plans_train UNION ALL SELECT sid, plans FROM trip_plans_test)),
pr AS (SELECT sid, CAST(i AS INTEGER) AS planid, TRY_CAST(json_extract_string(plans, '$[' || i || '].distance') AS BIGINT) AS distance, TRY_CAST(json_extract_string(plans, '$[' || i || '].price') AS BIGINT) AS price, TRY_CAST(json_extract_string(plans, '$[' || i || '].eta') AS BIGINT) AS eta, TRY_CAST(json_extract_string(plans, '$[' || i || '].transport_mode') AS INTEGER) AS transport_mode FROM (SELECT sid, plans, unnest(range(CAST(json_array_length(plans) AS BIGINT))) AS i FROM pl WHERE plans IS NOT NULL AND json_valid(plans) AND json_type(plans) = 'ARRAY')),
ctx AS (SELECT pr.*, q.pid, q.o, q.d, q.req_time, CAST(hour(q.req_time) AS INTEGER) AS hour, CAST(isodow(q.req_time) - 1 AS INTEGER) AS weekday, CAST(q.req_time AS DATE) AS req_date, date_trunc('hour', q.req_time) AS req_hour FROM pr JOIN q USING (sid)),
sp AS (SELECT sid, pid, o, d, req_time, CAST(hour(req_time) AS INTEGER) AS hour, CAST(isodow(req_time) - 1 AS INTEGER) AS weekday, CAST(req_time AS DATE) AS req_date, date_trunc('hour', req_time) AS req_hour FROM q WHERE sid IN (SELECT sid FROM pr)),
a AS (SELECT req_date, CAST(min(CAST(distance AS DOUBLE)) AS DOUBLE) AS daily_dist_min, CAST(max(CAST(distance AS DOUBLE)) AS DOUBLE) AS daily_dist_max, CAST(avg(CAST(distance AS DOUBLE)) AS DOUBLE) AS daily_dist_mean, CAST(stddev_samp(CAST(distance AS DOUBLE)) AS DOUBLE) AS daily_dist_std, CAST(min(CAST(price AS DOUBLE)) AS DOUBLE) AS daily_price_min, CAST(max(CAST(price AS DOUBLE)) AS DOUBLE) AS daily_price_max, CAST(avg(CAST(price AS DOUBLE)) AS DOUBLE) AS daily_price_mean, CAST(stddev_samp(CAST(price AS DOUBLE)) AS DOUBLE) AS daily_price_std, CAST(min(CAST(eta AS DOUBLE)) AS DOUBLE) AS daily_eta_min, CAST(max(CAST(eta AS DOUBLE)) AS DOUBLE) AS daily_eta_max, CAST(avg(CAST(eta AS DOUBLE)) AS DOUBLE) AS daily_eta_mean, CAST(stddev_samp(CAST(eta AS DOUBLE)) AS DOUBLE) AS daily_eta_std FROM ctx GROUP BY req_date),
b AS (SELECT req_hour, CAST(min(CAST(distance AS DOUBLE)) AS DOUBLE) AS hourly_dist_min, CAST(max(CAST(distance AS DOUBLE)) AS DOUBLE) AS hourly_dist_max, CAST(avg(CAST(distance AS DOUBLE)) AS DOUBLE) AS hourly_dist_mean, CAST(stddev_samp(CAST(distance AS DOUBLE)) AS DOUBLE) AS hourly_dist_std, CAST(min(CAST(price AS DOUBLE)) AS DOUBLE) AS hourly_price_min, CAST(max(CAST(price AS DOUBLE)) AS DOUBLE) AS hourly_price_max, CAST(avg(CAST(price AS DOUBLE)) AS DOUBLE) AS hourly_price_mean, CAST(stddev_samp(CAST(price AS DOUBLE)) AS DOUBLE) AS hourly_price_std, CAST(min(CAST(eta AS DOUBLE)) AS DOUBLE) AS hourly_eta_min, CAST(max(CAST(eta AS DOUBLE)) AS DOUBLE) AS hourly_eta_max, CAST(avg(CAST(eta AS DOUBLE)) AS DOUBLE) AS hourly_eta_mean, CAST(stddev_samp(CAST(eta AS DOUBLE)) AS DOUBLE) AS hourly_eta_std FROM ctx GROUP BY req_hour)
SELECT sp.sid, daily_dist_min, daily_dist_max, daily_dist_mean, daily_dist_std, daily_price_min, daily_price_max, daily_price_mean, daily_price_std, daily_eta_min, daily_eta_max, daily_eta_mean, daily_eta_std, hourly_dist_min, hourly_dist_max, hourly_dist_mean, hourly_dist_std, hourly_price_min, hourly_price_max, hourly_price_mean, hourly_price_std, hourly_eta_min, hourly_eta_max, hourly_eta_mean, hourly_eta_std FROM sp LEFT JOIN a USING (req_date) LEFT JOIN b USING (req_hour)
