-- All-items price level relative to the newest month.
WITH s AS (SELECT date, value FROM ({cpi_load}) WHERE area_code = '0000' AND item_code = 'SA0')
SELECT date AS month, value AS cpi, CAST(value AS DOUBLE) / CAST((SELECT arg_max(value, date) FROM s) AS DOUBLE) AS value FROM s
