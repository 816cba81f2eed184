WITH q AS (SELECT DISTINCT * FROM (SELECT *, false AS is_test FROM trip_queries_train UNION ALL SELECT *, true AS is_test FROM trip_queries_test)), pl AS (SELECT DISTINCT sid, plans FROM (SELECT sid, plans FROM trip_plans_train UNION ALL SELECT sid, plans FROM trip_plans_test)), pr AS (SELECT sid, CAST(i AS INTEGER) AS planid, TRY_CAST(json_extract_string(plans, '$[' || i || '].distance') AS BIGINT) AS distance, TRY_CAST(json_extract_string(plans, '$[' || i || '].price') AS BIGINT) AS price, TRY_CAST(json_extract_string(plans, '$[' || i || '].eta') AS BIGINT) AS eta, TRY_CAST(json_extract_string(plans, '$[' || i || '].transport_mode') AS INTEGER) AS transport_mode FROM (SELECT sid, plans, unnest(range(CAST(json_array_length(plans) AS BIGINT))) AS i FROM pl WHERE plans IS NOT NULL AND json_valid(plans) AND json_type(plans) = 'ARRAY')), c AS (SELECT sid, o, d, req_time, pid,
  CASE WHEN len(string_split(o, ',')) = 2 THEN TRY_CAST(trim(string_split(o, ',')[1]) AS DOUBLE) END AS o1,
  CASE WHEN len(string_split(o, ',')) = 2 THEN TRY_CAST(trim(string_split(o, ',')[2]) AS DOUBLE) END AS o2,
  CASE WHEN len(string_split(d, ',')) = 2 THEN TRY_CAST(trim(string_split(d, ',')[1]) AS DOUBLE) END AS d1,
  CASE WHEN len(string_split(d, ',')) = 2 THEN TRY_CAST(trim(string_split(d, ',')[2]) AS DOUBLE) END AS d2
  FROM q),
s AS (SELECT q.sid, coalesce(max(distance), -1) AS max_dist, coalesce(min(distance), -1) AS min_dist, coalesce(avg(distance), -1) AS mean_dist, coalesce(stddev_pop(distance), -1) AS std_dist, CASE WHEN count(pr.sid) = 0 THEN -1 ELSE max(coalesce(price, 0)) END AS max_price, CASE WHEN count(pr.sid) = 0 THEN -1 ELSE min(coalesce(price, 0)) END AS min_price, CASE WHEN count(pr.sid) = 0 THEN -1 ELSE avg(coalesce(price, 0)) END AS mean_price, CASE WHEN count(pr.sid) = 0 THEN -1 ELSE stddev_pop(coalesce(price, 0)) END AS std_price, coalesce(max(eta), -1) AS max_eta, coalesce(min(eta), -1) AS min_eta, coalesce(avg(eta), -1) AS mean_eta, coalesce(stddev_pop(eta), -1) AS std_eta FROM q LEFT JOIN pr USING (sid) GROUP BY q.sid),
f AS (SELECT s.*, sqrt((d1 - o1) ^ 2 + (d2 - o2) ^ 2) AS fly_dist FROM s JOIN c USING (sid))
SELECT sid, fly_dist, fly_dist / nullif(mean_dist, 0) AS fly_dist_per_dist, fly_dist / nullif(mean_eta, 0) AS fly_dist_per_eta,
 mean_price / nullif(fly_dist, 0) AS price_per_fly_dist FROM f
