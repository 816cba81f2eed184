WITH q AS (SELECT DISTINCT * FROM (SELECT *, false AS is_test FROM trip_queries_train UNION ALL SELECT *, true AS is_test FROM trip_queries_test)),
pl AS (SELECT DISTINCT sid, plans FROM (SELECT sid, plans FROM trip_plans_train UNION ALL SELECT sid, plans FROM trip_plans_test)),
pr AS (SELECT sid, CAST(i AS INTEGER) AS planid, TRY_CAST(json_extract_string(plans, '$[' || i || '].distance') AS BIGINT) AS distance, TRY_CAST(json_extract_string(plans, '$[' || i || '].price') AS BIGINT) AS price, TRY_CAST(json_extract_string(plans, '$[' || i || '].eta') AS BIGINT) AS eta, TRY_CAST(json_extract_string(plans, '$[' || i || '].transport_mode') AS INTEGER) AS transport_mode FROM (SELECT sid, plans, unnest(range(CAST(json_array_length(plans) AS BIGINT))) AS i FROM pl WHERE plans IS NOT NULL AND json_valid(plans) AND json_type(plans) = 'ARRAY')),
mm AS (SELECT sid, transport_mode AS m, avg(distance) AS dist, avg(price) AS price, avg(eta) AS eta FROM pr GROUP BY sid, transport_mode),
pp AS (SELECT a.i AS mode_x, b.i AS mode_y FROM range(1, 12) a(i), range(1, 12) b(i) WHERE a.i < b.i),
sids AS (SELECT DISTINCT sid FROM pr)
SELECT sids.sid, CAST(pp.mode_x AS INTEGER) AS mode_x, CAST(pp.mode_y AS INTEGER) AS mode_y, x.dist - y.dist AS dist_diff, x.price - y.price AS price_diff, x.eta - y.eta AS eta_diff FROM sids CROSS JOIN pp LEFT JOIN mm x ON x.sid = sids.sid AND x.m = pp.mode_x LEFT JOIN mm y ON y.sid = sids.sid AND y.m = pp.mode_y
