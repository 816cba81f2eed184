WITH q AS (SELECT DISTINCT * FROM (SELECT *, false AS is_test FROM trip_queries_train UNION ALL SELECT *, true AS is_test FROM trip_queries_test)),
pl AS (SELECT DISTINCT sid, plans FROM (SELECT sid, plans FROM trip_plans_train UNION ALL SELECT sid, plans FROM trip_plans_test)),
pr AS (SELECT sid, CAST(i AS INTEGER) AS planid, TRY_CAST(json_extract_string(plans, '$[' || i || '].distance') AS BIGINT) AS distance, TRY_CAST(json_extract_string(plans, '$[' || i || '].price') AS BIGINT) AS price, TRY_CAST(json_extract_string(plans, '$[' || i || '].eta') AS BIGINT) AS eta, TRY_CAST(json_extract_string(plans, '$[' || i || '].transport_mode') AS INTEGER) AS transport_mode FROM (SELECT sid, plans, unnest(range(CAST(json_array_length(plans) AS BIGINT))) AS i FROM pl WHERE plans IS NOT NULL AND json_valid(plans) AND json_type(plans) = 'ARRAY')),
rp AS (SELECT a.i AS rank_x, b.i AS rank_y FROM range(0, 7) a(i), range(0, 7) b(i) WHERE a.i < b.i),
sids AS (SELECT DISTINCT sid FROM pr)
SELECT sids.sid, CAST(rp.rank_x AS INTEGER) AS rank_x, CAST(rp.rank_y AS INTEGER) AS rank_y, CAST(x.distance AS DOUBLE) / nullif(y.distance, 0) AS dist_ratio, CAST(x.distance AS DOUBLE) - y.distance AS dist_diff, CAST(x.price AS DOUBLE) / nullif(y.price, 0) AS price_ratio, CAST(x.price AS DOUBLE) - y.price AS price_diff, CAST(x.eta AS DOUBLE) / nullif(y.eta, 0) AS eta_ratio, CAST(x.eta AS DOUBLE) - y.eta AS eta_diff FROM sids CROSS JOIN rp LEFT JOIN pr x ON x.sid = sids.sid AND x.planid = rp.rank_x LEFT JOIN pr y ON y.sid = sids.sid AND y.planid = rp.rank_y
