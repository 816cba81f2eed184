WITH q AS (SELECT DISTINCT * FROM (SELECT *, false AS is_test FROM trip_queries_train UNION ALL SELECT *, true AS is_test FROM trip_queries_test)), pl AS (SELECT DISTINCT sid, plans FROM (SELECT sid, plans FROM trip_plans_train UNION ALL SELECT sid, plans FROM trip_plans_test)), pr AS (SELECT sid, CAST(i AS INTEGER) AS planid, TRY_CAST(json_extract_string(plans, '$[' || i || '].distance') AS BIGINT) AS distance, TRY_CAST(json_extract_string(plans, '$[' || i || '].price') AS BIGINT) AS price, TRY_CAST(json_extract_string(plans, '$[' || i || '].eta') AS BIGINT) AS eta, TRY_CAST(json_extract_string(plans, '$[' || i || '].transport_mode') AS INTEGER) AS transport_mode FROM (SELECT sid, plans, unnest(range(CAST(json_array_length(plans) AS BIGINT))) AS i FROM pl WHERE plans IS NOT NULL AND json_valid(plans) AND json_type(plans) = 'ARRAY'))
SELECT * FROM pr
