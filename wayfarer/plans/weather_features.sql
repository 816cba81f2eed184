WITH q AS (SELECT DISTINCT * FROM (SELECT *, false AS is_test FROM trip_queries_train UNION ALL SELECT *, true AS is_test FROM trip_queries_test)),
wt AS (SELECT city, k AS date, TRY_CAST(json_extract_string(doc, '$."' || k || '".max_temp') AS INTEGER) AS max_temp, TRY_CAST(json_extract_string(doc, '$."' || k || '".min_temp') AS INTEGER) AS min_temp, json_extract_string(doc, '$."' || k || '".weather') AS weather, TRY_CAST(json_extract_string(doc, '$."' || k || '".wind') AS INTEGER) AS wind FROM (SELECT city, doc, unnest(json_keys(doc)) AS k FROM weather_days))
SELECT q.sid, wt.max_temp, wt.min_temp, wt.wind, CAST(CASE weather WHEN 'q' THEN 0 WHEN 'dy' THEN 1 WHEN 'dyq' THEN 2 WHEN 'qdy' THEN 3 WHEN 'xq' THEN 4 WHEN 'xydy' THEN 5 END AS INTEGER) AS weather_code FROM q LEFT JOIN (SELECT * FROM wt WHERE city = 'metro_a') wt ON wt.date = strftime(q.req_time, '%m-%d')
