-- Merged diary entries: latest poll time and the declared fields by name.
WITH h AS (
  SELECT poll_name, poll_id, user_id, trim(arg_max(poll_ts, fetched_at)) AS t FROM diary_entry
  WHERE poll_name IN ('headache_log', 'headache_log_ext', 'morning_log', 'pill_log') GROUP BY 1, 2, 3
),
f AS ({diary_fields})
SELECT h.poll_name, h.poll_id, h.user_id,
  TRY_CAST(replace(regexp_replace(h.t, '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', ''), 'T', ' ') AS TIMESTAMP) AS poll_ts,
  max(f.value) FILTER (WHERE f.field = 'drug_dose') AS drug_dose, max(f.value) FILTER (WHERE f.field = 'drug_helped') AS drug_helped,
  max(f.value) FILTER (WHERE f.field = 'comment') AS comment, max(f.value) FILTER (WHERE f.field = 'end_time') AS end_time,
  max(f.value) FILTER (WHERE f.field = 'drug_used') AS drug_used, max(f.value) FILTER (WHERE f.field = 'start_time') AS start_time,
  max(f.value) FILTER (WHERE f.field = 'drug_type') AS drug_type, max(f.value) FILTER (WHERE f.field = 'headache_type') AS headache_type,
  max(f.value) FILTER (WHERE f.field = 'preiod_day') AS preiod_day, max(f.value) FILTER (WHERE f.field = 'period') AS period,
  max(f.value) FILTER (WHERE f.field = 'fatigue') AS fatigue, max(f.value) FILTER (WHERE f.field = 'slept_enough') AS slept_enough,
  max(f.value) FILTER (WHERE f.field = 'midnight_woke_up') AS midnight_woke_up, max(f.value) FILTER (WHERE f.field = 'cramping') AS cramping,
  max(f.value) FILTER (WHERE f.field = 'awaken_by') AS awaken_by, max(f.value) FILTER (WHERE f.field = 'sleep_end_time') AS sleep_end_time,
  max(f.value) FILTER (WHERE f.field = 'sleep_start_time') AS sleep_start_time, max(f.value) FILTER (WHERE f.field = 'drug_purpose') AS drug_purpose
FROM h LEFT JOIN f USING (poll_name, poll_id, user_id)
GROUP BY 1, 2, 3, 4
