WITH q AS (SELECT DISTINCT * FROM (SELECT *, false AS is_test FROM trip_queries_train UNION ALL SELECT *, true AS is_test FROM trip_queries_test)),
ch AS (SELECT DISTINCT sid, click_mode FROM trip_choices),
s AS (SELECT q.*, CAST(CASE WHEN q.is_test THEN -1 ELSE coalesce(ch.click_mode, 0) END AS INTEGER) AS label FROM q LEFT JOIN ch USING (sid)),
lo AS (SELECT o, count(DISTINCT day(req_time)) AS o_nunique_day, count(DISTINCT hour(req_time)) AS o_nunique_hour, count(DISTINCT pid) AS o_nunique_pid, count(DISTINCT label) AS o_nunique_click FROM s WHERE o IS NOT NULL GROUP BY o),
ld AS (SELECT d, count(DISTINCT day(req_time)) AS d_nunique_day, count(DISTINCT hour(req_time)) AS d_nunique_hour, count(DISTINCT pid) AS d_nunique_pid, count(DISTINCT label) AS d_nunique_click FROM s WHERE d IS NOT NULL GROUP BY d),
lod AS (SELECT o, d, count(DISTINCT day(req_time)) AS od_nunique_day, count(DISTINCT hour(req_time)) AS od_nunique_hour, count(DISTINCT pid) AS od_nunique_pid, count(DISTINCT label) AS od_nunique_click FROM s WHERE o IS NOT NULL AND d IS NOT NULL GROUP BY o, d)
SELECT * FROM (SELECT DISTINCT o, d FROM s WHERE o IS NOT NULL AND d IS NOT NULL) p LEFT JOIN lo USING (o) LEFT JOIN ld USING (d) LEFT JOIN lod USING (o, d)
