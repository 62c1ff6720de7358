-- Target table of each landed diary row.
SELECT poll_id, user_id, fetched_at,
  CASE WHEN poll_name IN ('headache_log', 'headache_log_ext', 'morning_log', 'pill_log') THEN poll_name END AS target
FROM diary_entry
