SELECT 'trip_queries_train' AS table_name, count(*) AS n_rows, CAST((SELECT count(*) FROM (DESCRIBE trip_queries_train)) AS INTEGER) AS n_columns, CAST(NULL AS TIMESTAMP) AS min_time, CAST(NULL AS TIMESTAMP) AS max_time FROM trip_queries_train
UNION ALL
SELECT 'trip_queries_test' AS table_name, count(*) AS n_rows, CAST((SELECT count(*) FROM (DESCRIBE trip_queries_test)) AS INTEGER) AS n_columns, CAST(NULL AS TIMESTAMP) AS min_time, CAST(NULL AS TIMESTAMP) AS max_time FROM trip_queries_test
UNION ALL
SELECT 'trip_plans_train' AS table_name, count(*) AS n_rows, CAST((SELECT count(*) FROM (DESCRIBE trip_plans_train)) AS INTEGER) AS n_columns, CAST(NULL AS TIMESTAMP) AS min_time, CAST(NULL AS TIMESTAMP) AS max_time FROM trip_plans_train
UNION ALL
SELECT 'trip_plans_test' AS table_name, count(*) AS n_rows, CAST((SELECT count(*) FROM (DESCRIBE trip_plans_test)) AS INTEGER) AS n_columns, CAST(NULL AS TIMESTAMP) AS min_time, CAST(NULL AS TIMESTAMP) AS max_time FROM trip_plans_test
UNION ALL
SELECT 'trip_choices' AS table_name, count(*) AS n_rows, CAST((SELECT count(*) FROM (DESCRIBE trip_choices)) AS INTEGER) AS n_columns, min(click_time) AS min_time, max(click_time) AS max_time FROM trip_choices
UNION ALL
SELECT 'user_profiles' AS table_name, count(*) AS n_rows, CAST((SELECT count(*) FROM (DESCRIBE user_profiles)) AS INTEGER) AS n_columns, CAST(NULL AS TIMESTAMP) AS min_time, CAST(NULL AS TIMESTAMP) AS max_time FROM user_profiles
