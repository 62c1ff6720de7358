-- Weekly sleep and fatigue averages per user (weeks start on Monday).
SELECT user_id, CAST(date_trunc('week', poll_ts) AS DATE) AS week, count(*) AS nights,
  avg(CAST(fatigue AS DOUBLE)) AS avg_fatigue, avg(CAST(slept_enough AS DOUBLE)) AS avg_slept_enough,
  count(*) FILTER (WHERE midnight_woke_up) AS woke_up_nights
FROM ({stage_morning_log}) GROUP BY 1, 2
