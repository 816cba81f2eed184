WITH q AS (SELECT DISTINCT * FROM (SELECT *, false AS is_test FROM trip_queries_train UNION ALL SELECT *, true AS is_test FROM trip_queries_test)),
ch AS (SELECT DISTINCT sid, click_mode FROM trip_choices),
s AS (SELECT q.*, CAST(CASE WHEN q.is_test THEN -1 ELSE coalesce(ch.click_mode, 0) END AS INTEGER) AS label FROM q LEFT JOIN ch USING (sid)),
t AS (SELECT sid, label, req_time FROM s WHERE NOT is_test),
r AS (SELECT *, row_number() OVER (ORDER BY req_time DESC, sid DESC) AS rn FROM t)
SELECT sid, label AS click_mode, rn <= least(63388, (SELECT count(*) FROM t)) AS is_validation FROM r
