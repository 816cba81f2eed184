WITH s AS (
WITH q AS (SELECT DISTINCT * FROM (SELECT *, false AS is_test FROM trip_queries_train UNION ALL SELECT *, true AS is_test FROM trip_queries_test)), pl AS (SELECT DISTINCT sid, plans FROM (SELECT sid, plans FROM trip_plans_train UNION ALL SELECT sid, plans FROM trip_plans_test)), ch AS (SELECT DISTINCT sid, click_mode FROM trip_choices)
SELECT q.sid, q.pid, q.req_time, q.o, q.d, q.is_test, pl.plans,
       CAST(CASE WHEN q.is_test THEN -1 ELSE coalesce(ch.click_mode, 0) END AS INTEGER) AS click_mode
FROM q LEFT JOIN pl USING (sid) LEFT JOIN ch USING (sid)
),
fp AS (
WITH q AS (SELECT DISTINCT * FROM (SELECT *, false AS is_test FROM trip_queries_train UNION ALL SELECT *, true AS is_test FROM trip_queries_test)), pl AS (SELECT DISTINCT sid, plans FROM (SELECT sid, plans FROM trip_plans_train UNION ALL SELECT sid, plans FROM trip_plans_test)), pr AS (SELECT sid, CAST(i AS INTEGER) AS planid, TRY_CAST(json_extract_string(plans, '$[' || i || '].distance') AS BIGINT) AS distance, TRY_CAST(json_extract_string(plans, '$[' || i || '].price') AS BIGINT) AS price, TRY_CAST(json_extract_string(plans, '$[' || i || '].eta') AS BIGINT) AS eta, TRY_CAST(json_extract_string(plans, '$[' || i || '].transport_mode') AS INTEGER) AS transport_mode FROM (SELECT sid, plans, unnest(range(CAST(json_array_length(plans) AS BIGINT))) AS i FROM pl WHERE plans IS NOT NULL AND json_valid(plans) AND json_type(plans) = 'ARRAY'))
SELECT * FROM pr WHERE planid = 0
)
SELECT fp.transport_mode AS first_mode, count(*) AS sessions,
       CAST(sum(CASE WHEN s.click_mode = fp.transport_mode THEN 1 ELSE 0 END) AS BIGINT) AS first_clicked,
       sum(CASE WHEN s.click_mode = fp.transport_mode THEN 1 ELSE 0 END) / count(*) AS click_rate,
       avg(fp.distance) AS mean_distance, avg(fp.price) AS mean_price, avg(fp.eta) AS mean_eta
FROM s JOIN fp USING (sid)
WHERE NOT s.is_test
GROUP BY fp.transport_mode
