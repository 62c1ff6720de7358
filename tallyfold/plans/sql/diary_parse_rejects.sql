-- Present answers that the typed views cannot read.
WITH e AS ({diary_entries}),
hl AS (SELECT * FROM e WHERE poll_name IN ('headache_log', 'headache_log_ext')),
cand AS (
  SELECT poll_name, poll_id, user_id, 'drug_dose' AS field, drug_dose AS value, 'int' AS kind FROM hl
  UNION ALL SELECT poll_name, poll_id, user_id, 'end_time', end_time, 'ts' FROM hl
  UNION ALL SELECT poll_name, poll_id, user_id, 'start_time', start_time, 'ts' FROM hl
  UNION ALL SELECT poll_name, poll_id, user_id, 'preiod_day', preiod_day, 'int' FROM e WHERE poll_name = 'headache_log_ext'
  UNION ALL SELECT poll_name, poll_id, user_id, 'period', period, 'bool' FROM e WHERE poll_name = 'headache_log_ext'
  UNION ALL SELECT poll_name, poll_id, user_id, 'fatigue', fatigue, 'int' FROM e WHERE poll_name = 'morning_log'
  UNION ALL SELECT poll_name, poll_id, user_id, 'slept_enough', slept_enough, 'int' FROM e WHERE poll_name = 'morning_log'
  UNION ALL SELECT poll_name, poll_id, user_id, 'midnight_woke_up', midnight_woke_up, 'bool' FROM e WHERE poll_name = 'morning_log'
  UNION ALL SELECT poll_name, poll_id, user_id, 'cramping', cramping, 'int' FROM e WHERE poll_name = 'morning_log'
  UNION ALL SELECT poll_name, poll_id, user_id, 'awaken_by', awaken_by, 'int' FROM e WHERE poll_name = 'morning_log'
  UNION ALL SELECT poll_name, poll_id, user_id, 'sleep_end_time', sleep_end_time, 'ts' FROM e WHERE poll_name = 'morning_log'
  UNION ALL SELECT poll_name, poll_id, user_id, 'sleep_start_time', sleep_start_time, 'time' FROM e WHERE poll_name = 'morning_log'
  UNION ALL SELECT poll_name, poll_id, user_id, 'drug_dose', drug_dose, 'int' FROM e WHERE poll_name = 'pill_log'
)
SELECT poll_name, poll_id, user_id, field, value FROM cand
WHERE value IS NOT NULL AND NOT CASE kind
  WHEN 'int' THEN regexp_full_match(trim(value), '[+-]?[0-9]+') AND TRY_CAST(trim(value) AS INTEGER) IS NOT NULL
  WHEN 'bool' THEN lower(trim(value)) IN ('t','true','y','yes','on','1','f','false','n','no','off','0')
  WHEN 'ts' THEN regexp_full_match(replace(regexp_replace(trim(value), '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', ''), 'T', ' '),
                  '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?')
                 AND TRY_CAST(replace(regexp_replace(trim(value), '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', ''), 'T', ' ') AS TIMESTAMP) IS NOT NULL
  WHEN 'time' THEN regexp_full_match(trim(value), '[0-9]{1,2}:[0-9]{2}(:[0-9]{2})?')
                 AND CAST(split_part(trim(value), ':', 1) AS INT) < 24 AND CAST(split_part(trim(value), ':', 2) AS INT) < 60
                 AND coalesce(TRY_CAST(nullif(split_part(trim(value), ':', 3), '') AS INT), 0) < 60
  END
