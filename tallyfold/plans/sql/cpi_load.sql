-- The stored monthly index: accepted points, latest fetch per key.
WITH ok AS (
  SELECT make_timestamp(CAST(year AS INT), CAST(substr(period, 2, 2) AS INT), 1, 0, 0, 0) AS date,
         substr(series_id, 5, 4) AS area_code, substr(series_id, 9) AS item_code,
         round(CAST(trim(value) AS DECIMAL(38,12)), 2)::DECIMAL(10,2) AS value,
         coalesce(array_to_string(list_filter(footnotes, lambda x: x IS NOT NULL), ','), '') AS footnotes,
         fetched_at
  FROM cpi_point
  WHERE regexp_full_match(series_id, 'CUUR.{4}.{1,10}') AND regexp_full_match(period, 'M(0[1-9]|1[0-2])')
    AND regexp_full_match(year, '[0-9]{4}') AND regexp_full_match(trim(value), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
)
SELECT date, area_code, item_code, arg_max(value, fetched_at) AS value, arg_max(footnotes, fetched_at) AS footnotes
FROM ok GROUP BY 1, 2, 3
