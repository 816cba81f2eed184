WITH p AS (SELECT DISTINCT * FROM (SELECT * FROM trip_plans_train UNION ALL SELECT * FROM trip_plans_test)),
n AS (SELECT CAST(CASE WHEN plans IS NOT NULL AND json_valid(plans) AND json_type(plans) = 'ARRAY' THEN json_array_length(plans) ELSE 0 END AS DOUBLE) AS n FROM p)
SELECT count(*) AS count, avg(n) AS mean, stddev_samp(n) AS std, min(n) AS min, quantile_cont(n, 0.25) AS p25, quantile_cont(n, 0.5) AS p50, quantile_cont(n, 0.75) AS p75, max(n) AS max FROM n
