-- Typed basic headache entries.
SELECT poll_id, user_id, poll_ts, CASE WHEN regexp_full_match(trim(drug_dose), '[+-]?[0-9]+') THEN TRY_CAST(trim(drug_dose) AS INTEGER) END AS drug_dose, coalesce(drug_helped = 'Yes', false) AS drug_helped, comment,
  CASE WHEN regexp_full_match(replace(regexp_replace(trim(end_time), '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', ''), 'T', ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN TRY_CAST(replace(regexp_replace(trim(end_time), '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', ''), 'T', ' ') AS TIMESTAMP) END AS end_time, coalesce(drug_used = 'yes', false) AS drug_used, CASE WHEN regexp_full_match(replace(regexp_replace(trim(start_time), '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', ''), 'T', ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN TRY_CAST(replace(regexp_replace(trim(start_time), '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', ''), 'T', ' ') AS TIMESTAMP) END AS start_time,
  drug_type, headache_type
FROM ({diary_entries}) WHERE poll_name = 'headache_log'
