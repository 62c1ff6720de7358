-- Merged diary answers, one row per entry and declared field: each field from the latest fetch that has it.
WITH decl(poll_name, fields) AS (VALUES
  ('headache_log', ['drug_dose', 'drug_helped', 'comment', 'end_time', 'drug_used', 'start_time', 'drug_type', 'headache_type']),
  ('headache_log_ext', ['drug_dose', 'drug_helped', 'comment', 'end_time', 'drug_used', 'start_time', 'drug_type', 'headache_type', 'preiod_day', 'period']),
  ('morning_log', ['fatigue', 'slept_enough', 'midnight_woke_up', 'cramping', 'awaken_by', 'sleep_end_time', 'sleep_start_time']),
  ('pill_log', ['drug_type', 'drug_dose', 'drug_purpose'])),
p AS (SELECT e.*, d.fields FROM diary_entry e JOIN decl d USING (poll_name) WHERE json_valid(e.answers) AND json_type(e.answers) = 'OBJECT'),
kv AS (
  SELECT poll_name, poll_id, user_id, fetched_at, k AS field, json_extract_string(answers, '$."' || k || '"') AS value
  FROM p, unnest(json_keys(answers)) u(k) WHERE list_contains(fields, k)
)
SELECT poll_name, poll_id, user_id, field, arg_max_null(value, fetched_at) AS value FROM kv GROUP BY 1, 2, 3, 4
