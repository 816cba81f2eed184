WITH q AS (SELECT DISTINCT * FROM (SELECT *, false AS is_test FROM trip_queries_train UNION ALL SELECT *, true AS is_test FROM trip_queries_test)), pl AS (SELECT DISTINCT sid, plans FROM (SELECT sid, plans FROM trip_plans_train UNION ALL SELECT sid, plans FROM trip_plans_test)), ch AS (SELECT DISTINCT sid, click_mode FROM trip_choices)
SELECT q.sid, q.pid, q.req_time, q.o, q.d, q.is_test, pl.plans,
       CAST(CASE WHEN q.is_test THEN -1 ELSE coalesce(ch.click_mode, 0) END AS INTEGER) AS click_mode
FROM q LEFT JOIN pl USING (sid) LEFT JOIN ch USING (sid)
