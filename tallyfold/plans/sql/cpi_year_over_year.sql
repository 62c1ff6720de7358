-- Change of each series against the same month a year earlier.
WITH i AS ({cpi_load})
SELECT a.area_code, a.item_code, a.date, a.value, b.value AS prior_value,
       CASE WHEN b.value <> 0 THEN 100 * (CAST(a.value AS DOUBLE) / CAST(b.value AS DOUBLE) - 1) END AS yoy_pct
FROM i a JOIN i b ON a.area_code = b.area_code AND a.item_code = b.item_code AND b.date = a.date - INTERVAL 12 MONTH
