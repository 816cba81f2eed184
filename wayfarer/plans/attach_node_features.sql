WITH q AS (SELECT DISTINCT * FROM (SELECT *, false AS is_test FROM trip_queries_train UNION ALL SELECT *, true AS is_test FROM trip_queries_test)),
e AS (SELECT DISTINCT least(o, d) AS u, greatest(o, d) AS v FROM q WHERE o IS NOT NULL AND d IS NOT NULL AND o <> d),
deg AS (SELECT x, count(*) AS deg FROM (SELECT u AS x FROM e UNION ALL SELECT v FROM e) GROUP BY x),
tri AS (SELECT e1.u AS a, e1.v AS b, e2.v AS c FROM e e1 JOIN e e2 ON e1.u = e2.u AND e1.v < e2.v JOIN e e3 ON e3.u = e1.v AND e3.v = e2.v),
tc AS (SELECT x, count(*) AS t FROM (SELECT a AS x FROM tri UNION ALL SELECT b FROM tri UNION ALL SELECT c FROM tri) GROUP BY x),
vx AS (SELECT DISTINCT x AS od FROM (SELECT o AS x FROM q UNION ALL SELECT d FROM q) WHERE x IS NOT NULL),
cl AS (SELECT vx.od, CAST(CASE WHEN deg.deg >= 2 THEN 2.0 * coalesce(tc.t, 0) / (deg.deg * (deg.deg - 1)) ELSE 0 END AS DOUBLE) AS cluster FROM vx LEFT JOIN deg ON deg.x = vx.od LEFT JOIN tc ON tc.x = vx.od)
SELECT q.sid, a.cluster AS o_cluster, b.cluster AS d_cluster FROM q LEFT JOIN cl a ON a.od = q.o LEFT JOIN cl b ON b.od = q.d
