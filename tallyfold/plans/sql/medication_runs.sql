-- Runs of consecutive days on which a user took the same drug for a headache.
WITH d AS (
  SELECT DISTINCT user_id, drug_type, CAST(start_time AS DATE) AS day
  FROM ({headache_events}) WHERE drug_used AND start_time IS NOT NULL
),
g AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY user_id, drug_type ORDER BY day) AS INT) AS island FROM d)
SELECT user_id, drug_type, min(day) AS run_start, max(day) AS run_end, count(*) AS days
FROM g GROUP BY user_id, drug_type, island
