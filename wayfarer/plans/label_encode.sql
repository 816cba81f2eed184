WITH q AS (SELECT DISTINCT * FROM (SELECT *, false AS is_test FROM trip_queries_train UNION ALL SELECT *, true AS is_test FROM trip_queries_test)),
x AS (SELECT sid, o, d, CAST(CASE WHEN isodow(req_time) = 7 THEN 0 ELSE isodow(req_time) - 1 END AS VARCHAR) || '_' || CAST(CASE WHEN hour(req_time) BETWEEN 8 AND 17 THEN hour(req_time) WHEN hour(req_time) BETWEEN 18 AND 20 THEN 1 WHEN hour(req_time) BETWEEN 6 AND 7 THEN 2 ELSE 0 END AS VARCHAR) AS dp FROM q),
co AS (SELECT o, CAST(row_number() OVER (ORDER BY o) - 1 AS INTEGER) AS o_code FROM (SELECT DISTINCT o FROM x WHERE o IS NOT NULL)),
cd AS (SELECT d, CAST(row_number() OVER (ORDER BY d) - 1 AS INTEGER) AS d_code FROM (SELECT DISTINCT d FROM x WHERE d IS NOT NULL)),
cp AS (SELECT dp, CAST(row_number() OVER (ORDER BY dp) - 1 AS INTEGER) AS daypart_code FROM (SELECT DISTINCT dp FROM x))
SELECT x.sid, o_code, d_code, daypart_code FROM x LEFT JOIN co USING (o) LEFT JOIN cd USING (d) LEFT JOIN cp USING (dp)
