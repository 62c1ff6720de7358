-- One text column per declared answer key, plus the sorted undeclared keys.
WITH decl(poll_name, fields) AS (VALUES
  ('headache_log', ['drug_dose', 'drug_helped', 'comment', 'end_time', 'drug_used', 'start_time', 'drug_type', 'headache_type']),
  ('headache_log_ext', ['drug_dose', 'drug_helped', 'comment', 'end_time', 'drug_used', 'start_time', 'drug_type', 'headache_type', 'preiod_day', 'period']),
  ('morning_log', ['fatigue', 'slept_enough', 'midnight_woke_up', 'cramping', 'awaken_by', 'sleep_end_time', 'sleep_start_time']),
  ('pill_log', ['drug_type', 'drug_dose', 'drug_purpose'])),
e AS (
  SELECT d.*, coalesce(decl.fields, []) AS fields,
         CASE WHEN json_valid(answers) AND json_type(answers) = 'OBJECT' THEN answers END AS a
  FROM diary_entry d LEFT JOIN decl USING (poll_name)
)
SELECT poll_name, poll_id, user_id, fetched_at,
  json_extract_string(a, '$.drug_dose') AS drug_dose, json_extract_string(a, '$.drug_helped') AS drug_helped,
  json_extract_string(a, '$.comment') AS comment, json_extract_string(a, '$.end_time') AS end_time,
  json_extract_string(a, '$.drug_used') AS drug_used, json_extract_string(a, '$.start_time') AS start_time,
  json_extract_string(a, '$.drug_type') AS drug_type, json_extract_string(a, '$.headache_type') AS headache_type,
  json_extract_string(a, '$.preiod_day') AS preiod_day, json_extract_string(a, '$.period') AS period,
  json_extract_string(a, '$.fatigue') AS fatigue, json_extract_string(a, '$.slept_enough') AS slept_enough,
  json_extract_string(a, '$.midnight_woke_up') AS midnight_woke_up, json_extract_string(a, '$.cramping') AS cramping,
  json_extract_string(a, '$.awaken_by') AS awaken_by, json_extract_string(a, '$.sleep_end_time') AS sleep_end_time,
  json_extract_string(a, '$.sleep_start_time') AS sleep_start_time, json_extract_string(a, '$.drug_purpose') AS drug_purpose,
  list_sort(list_filter(coalesce(json_keys(a), []), lambda k: NOT list_contains(fields, k))) AS unknown_keys
FROM e
