-- Headache events of both forms with a readable start time.
SELECT user_id, poll_id, start_time, drug_used, drug_helped, drug_type FROM ({stage_headache_log})
UNION ALL
SELECT user_id, poll_id, start_time, drug_used, drug_helped, drug_type FROM ({stage_headache_log_ext})
