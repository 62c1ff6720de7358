-- Medicated days per user, each with the number of such days among the 30 that end with it.
WITH d AS (SELECT DISTINCT user_id, CAST(start_time AS DATE) AS day FROM ({headache_events}) WHERE drug_used AND start_time IS NOT NULL)
SELECT a.user_id, a.day, CAST(count(*) AS INT) AS days_30, count(*) >= 10 AS overuse
FROM d a JOIN d b ON b.user_id = a.user_id AND b.day BETWEEN a.day - 29 AND a.day GROUP BY 1, 2
