WITH c AS (SELECT DISTINCT * FROM trip_choices)
SELECT click_mode, count(*) AS clicks FROM c GROUP BY click_mode
