-- Rows of every stored output.
SELECT 'expenses_mart' AS name, count(*) AS row_count FROM ({expenses_mart})
UNION ALL SELECT 'expenses_by_month_mart', count(*) FROM ({expenses_by_month_mart})
UNION ALL SELECT 'conform_fetched_transactions', count(*) FROM ({conform_fetched_transactions}) WHERE valid
UNION ALL SELECT poll, (SELECT count(*) FROM diary_entry WHERE poll_name = poll)
FROM (VALUES ('headache_log'), ('headache_log_ext'), ('morning_log'), ('pill_log')) p(poll)
