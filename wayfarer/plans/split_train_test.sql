WITH q AS (SELECT DISTINCT * FROM (SELECT *, false AS is_test FROM trip_queries_train UNION ALL SELECT *, true AS is_test FROM trip_queries_test)),
pl AS (SELECT DISTINCT sid, plans FROM (SELECT sid, plans FROM trip_plans_train UNION ALL SELECT sid, plans FROM trip_plans_test)),
pr AS (SELECT sid, CAST(i AS INTEGER) AS planid, TRY_CAST(json_extract_string(plans, '$[' || i || '].distance') AS BIGINT) AS distance, TRY_CAST(json_extract_string(plans, '$[' || i || '].price') AS BIGINT) AS price, TRY_CAST(json_extract_string(plans, '$[' || i || '].eta') AS BIGINT) AS eta, TRY_CAST(json_extract_string(plans, '$[' || i || '].transport_mode') AS INTEGER) AS transport_mode FROM (SELECT sid, plans, unnest(range(CAST(json_array_length(plans) AS BIGINT))) AS i FROM pl WHERE plans IS NOT NULL AND json_valid(plans) AND json_type(plans) = 'ARRAY')),
ch AS (SELECT DISTINCT sid, click_mode FROM trip_choices),
s AS (SELECT q.*, CAST(CASE WHEN q.is_test THEN -1 ELSE coalesce(ch.click_mode, 0) END AS INTEGER) AS label FROM q LEFT JOIN ch USING (sid))
SELECT s.sid, s.label <> -1 AS is_train, s.label AS click_mode, CASE WHEN count(pr.sid) = 0 THEN -1 ELSE max(distance) END AS max_dist, CASE WHEN count(pr.sid) = 0 THEN -1 ELSE min(distance) END AS min_dist, CASE WHEN count(pr.sid) = 0 THEN -1 ELSE avg(distance) END AS mean_dist, CASE WHEN count(pr.sid) = 0 THEN -1 ELSE stddev_pop(distance) END AS std_dist, CASE WHEN count(pr.sid) = 0 THEN -1 ELSE max(coalesce(price, 0)) END AS max_price, CASE WHEN count(pr.sid) = 0 THEN -1 ELSE min(coalesce(price, 0)) END AS min_price, CASE WHEN count(pr.sid) = 0 THEN -1 ELSE avg(coalesce(price, 0)) END AS mean_price, CASE WHEN count(pr.sid) = 0 THEN -1 ELSE stddev_pop(coalesce(price, 0)) END AS std_price, CASE WHEN count(pr.sid) = 0 THEN -1 ELSE max(eta) END AS max_eta, CASE WHEN count(pr.sid) = 0 THEN -1 ELSE min(eta) END AS min_eta, CASE WHEN count(pr.sid) = 0 THEN -1 ELSE avg(eta) END AS mean_eta, CASE WHEN count(pr.sid) = 0 THEN -1 ELSE stddev_pop(eta) END AS std_eta FROM s LEFT JOIN pr USING (sid) GROUP BY s.sid, s.label
