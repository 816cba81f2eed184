WITH q AS (SELECT DISTINCT * FROM (SELECT *, false AS is_test FROM trip_queries_train UNION ALL SELECT *, true AS is_test FROM trip_queries_test)), pl AS (SELECT DISTINCT sid, plans FROM (SELECT sid, plans FROM trip_plans_train UNION ALL SELECT sid, plans FROM trip_plans_test)), pr AS (SELECT sid, CAST(i AS INTEGER) AS planid, TRY_CAST(json_extract_string(plans, '$[' || i || '].distance') AS BIGINT) AS distance, TRY_CAST(json_extract_string(plans, '$[' || i || '].price') AS BIGINT) AS price, TRY_CAST(json_extract_string(plans, '$[' || i || '].eta') AS BIGINT) AS eta, TRY_CAST(json_extract_string(plans, '$[' || i || '].transport_mode') AS INTEGER) AS transport_mode FROM (SELECT sid, plans, unnest(range(CAST(json_array_length(plans) AS BIGINT))) AS i FROM pl WHERE plans IS NOT NULL AND json_valid(plans) AND json_type(plans) = 'ARRAY'))
SELECT q.sid, CAST(count(pr.sid) = 0 AS INTEGER) AS mode_feas_0,
 CAST(coalesce(bool_or(pr.transport_mode = 1), false) AS INTEGER) AS mode_feas_1, CAST(coalesce(bool_or(pr.transport_mode = 2), false) AS INTEGER) AS mode_feas_2, CAST(coalesce(bool_or(pr.transport_mode = 3), false) AS INTEGER) AS mode_feas_3, CAST(coalesce(bool_or(pr.transport_mode = 4), false) AS INTEGER) AS mode_feas_4, CAST(coalesce(bool_or(pr.transport_mode = 5), false) AS INTEGER) AS mode_feas_5, CAST(coalesce(bool_or(pr.transport_mode = 6), false) AS INTEGER) AS mode_feas_6, CAST(coalesce(bool_or(pr.transport_mode = 7), false) AS INTEGER) AS mode_feas_7, CAST(coalesce(bool_or(pr.transport_mode = 8), false) AS INTEGER) AS mode_feas_8, CAST(coalesce(bool_or(pr.transport_mode = 9), false) AS INTEGER) AS mode_feas_9, CAST(coalesce(bool_or(pr.transport_mode = 10), false) AS INTEGER) AS mode_feas_10, CAST(coalesce(bool_or(pr.transport_mode = 11), false) AS INTEGER) AS mode_feas_11
FROM q LEFT JOIN pr USING (sid) GROUP BY q.sid
