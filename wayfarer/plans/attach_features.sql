WITH q AS (SELECT DISTINCT * FROM (SELECT *, false AS is_test FROM trip_queries_train UNION ALL SELECT *, true AS is_test FROM trip_queries_test)),
s AS (SELECT *, hour(req_time) AS h, isodow(req_time) AS w, day(req_time) AS m FROM q),
u AS (SELECT pid, count(DISTINCT h) AS hours, count(DISTINCT m) AS days, count(DISTINCT o) AS os, count(DISTINCT d) AS ds
  FROM s WHERE pid IS NOT NULL GROUP BY pid),
lo AS (SELECT o, count(DISTINCT m) AS days, count(DISTINCT h) AS hours, count(DISTINCT pid) AS pids FROM s GROUP BY o),
ld AS (SELECT d, count(DISTINCT m) AS days, count(DISTINCT h) AS hours, count(DISTINCT pid) AS pids FROM s GROUP BY d),
lp AS (SELECT o, d, count(DISTINCT m) AS days, count(DISTINCT h) AS hours, count(DISTINCT pid) AS pids
  FROM s WHERE o IS NOT NULL AND d IS NOT NULL GROUP BY o, d),
t AS (SELECT h, w, count(DISTINCT o) AS os, count(DISTINCT d) AS ds, count(DISTINCT coalesce(pid, -1)) AS pids FROM s GROUP BY h, w)
SELECT s.sid, u.hours AS pid_nunique_hour, u.days AS pid_nunique_day, u.os AS pid_nunique_o, u.ds AS pid_nunique_d,
  u.hours / nullif(u.days, 0) AS pid_hour_per_day, u.os / nullif(u.ds, 0) AS pid_o_per_d,
  CASE WHEN lp.o IS NOT NULL THEN lo.days END AS o_nunique_day, CASE WHEN lp.o IS NOT NULL THEN lo.hours END AS o_nunique_hour,
  CASE WHEN lp.o IS NOT NULL THEN lo.pids END AS o_nunique_pid,
  CASE WHEN lp.o IS NOT NULL THEN ld.days END AS d_nunique_day, CASE WHEN lp.o IS NOT NULL THEN ld.hours END AS d_nunique_hour,
  CASE WHEN lp.o IS NOT NULL THEN ld.pids END AS d_nunique_pid,
  lp.days AS od_nunique_day, lp.hours AS od_nunique_hour, lp.pids AS od_nunique_pid,
  t.os AS weekday_hour_o_cnt, t.ds AS weekday_hour_d_cnt, t.pids AS weekday_hour_pid_cnt
FROM s LEFT JOIN u ON u.pid = s.pid LEFT JOIN lo ON lo.o = s.o LEFT JOIN ld ON ld.d = s.d
LEFT JOIN lp ON lp.o = s.o AND lp.d = s.d LEFT JOIN t ON t.h = s.h AND t.w = s.w
