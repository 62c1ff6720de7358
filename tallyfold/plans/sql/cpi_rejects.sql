-- Landed index points the load refuses, with the first failed rule.
SELECT series_id, year, period, value, fetched_at,
  CASE WHEN NOT coalesce(regexp_full_match(series_id, 'CUUR.{4}.{1,10}'), false) THEN 'bad_series'
       WHEN NOT coalesce(regexp_full_match(period, 'M(0[1-9]|1[0-2])'), false) THEN 'bad_period'
       WHEN NOT coalesce(regexp_full_match(year, '[0-9]{4}'), false) THEN 'bad_year'
       WHEN NOT coalesce(regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) THEN 'bad_value'
  END AS reason
FROM cpi_point
WHERE NOT coalesce(regexp_full_match(series_id, 'CUUR.{4}.{1,10}'), false)
   OR NOT coalesce(regexp_full_match(period, 'M(0[1-9]|1[0-2])'), false)
   OR NOT coalesce(regexp_full_match(year, '[0-9]{4}'), false)
   OR NOT coalesce(regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false)
