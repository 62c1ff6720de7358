-- Typed morning sleep entries.
SELECT poll_id, user_id, poll_ts, CASE WHEN regexp_full_match(trim(fatigue), '[+-]?[0-9]+') THEN TRY_CAST(trim(fatigue) AS INTEGER) END AS fatigue, CASE WHEN regexp_full_match(trim(slept_enough), '[+-]?[0-9]+') THEN TRY_CAST(trim(slept_enough) AS INTEGER) END AS slept_enough,
  CASE WHEN lower(trim(midnight_woke_up)) IN ('t','true','y','yes','on','1') THEN true WHEN lower(trim(midnight_woke_up)) IN ('f','false','n','no','off','0') THEN false END AS midnight_woke_up, CASE WHEN regexp_full_match(trim(cramping), '[+-]?[0-9]+') THEN TRY_CAST(trim(cramping) AS INTEGER) END AS cramping, CASE WHEN regexp_full_match(trim(awaken_by), '[+-]?[0-9]+') THEN TRY_CAST(trim(awaken_by) AS INTEGER) END AS awaken_by,
  CASE WHEN regexp_full_match(replace(regexp_replace(trim(sleep_end_time), '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', ''), 'T', ' '), '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?') THEN TRY_CAST(replace(regexp_replace(trim(sleep_end_time), '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$', ''), 'T', ' ') AS TIMESTAMP) END AS sleep_end_time,
  CASE WHEN regexp_full_match(trim(sleep_start_time), '[0-9]{1,2}:[0-9]{2}(:[0-9]{2})?')
        AND CAST(split_part(trim(sleep_start_time), ':', 1) AS INT) < 24 AND CAST(split_part(trim(sleep_start_time), ':', 2) AS INT) < 60
        AND coalesce(TRY_CAST(nullif(split_part(trim(sleep_start_time), ':', 3), '') AS INT), 0) < 60
       THEN printf('%02d:%02d:%02d', CAST(split_part(trim(sleep_start_time), ':', 1) AS INT), CAST(split_part(trim(sleep_start_time), ':', 2) AS INT),
                   coalesce(TRY_CAST(nullif(split_part(trim(sleep_start_time), ':', 3), '') AS INT), 0)) END AS sleep_start_time
FROM ({diary_entries}) WHERE poll_name = 'morning_log'
