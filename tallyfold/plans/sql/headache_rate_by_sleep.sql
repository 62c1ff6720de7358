-- Headache days among the mornings of each user and sleep quality.
WITH m AS (
  SELECT user_id, CAST(sleep_end_time AS DATE) AS day, slept_enough, fatigue FROM ({stage_morning_log}) WHERE sleep_end_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, CAST(sleep_end_time AS DATE) ORDER BY poll_ts DESC NULLS LAST, poll_id DESC) = 1
),
h AS (SELECT DISTINCT user_id, CAST(start_time AS DATE) AS day FROM ({headache_events}) WHERE start_time IS NOT NULL)
SELECT m.user_id, m.slept_enough, count(*) AS mornings, count(h.day) AS headache_days, count(h.day) / count(*) AS headache_share, avg(m.fatigue) AS avg_fatigue
FROM m LEFT JOIN h ON h.user_id = m.user_id AND h.day = m.day GROUP BY 1, 2
