-- Newest stored answer time and entry count per poll and user.
SELECT poll_name, user_id, max(poll_ts) AS newest_poll_ts, count(*) AS entries FROM ({diary_entries}) GROUP BY 1, 2
