-- Longest run and longest gap per user.
SELECT user_id, max(event_streak) AS longest_run, max(days_since_event) AS longest_gap,
       count(*) FILTER (WHERE events > 0) AS event_days, count(*) AS days
FROM ({daily_streaks}) GROUP BY 1
