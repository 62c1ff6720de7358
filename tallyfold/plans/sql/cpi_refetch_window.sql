-- Per area, the earliest over items of each item's newest month.
WITH i AS ({cpi_load}), per_item AS (SELECT area_code, item_code, max(date) AS newest FROM i GROUP BY 1, 2)
SELECT area_code, min(newest) AS newest_common, CAST(year(min(newest)) AS INT) AS refetch_from_year,
       date_trunc('month', min(newest)) = TIMESTAMP '2022-11-01' AS up_to_date
FROM per_item GROUP BY 1
