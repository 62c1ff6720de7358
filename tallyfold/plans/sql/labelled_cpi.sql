-- The stored index with area and item names.
WITH i AS ({cpi_load}), c AS (SELECT DISTINCT code_kind, code, name FROM cpi_code)
SELECT i.*, a.name AS area_name, t.name AS item_name
FROM i LEFT JOIN c a ON a.code_kind = 'area' AND a.code = i.area_code
LEFT JOIN c t ON t.code_kind = 'item' AND t.code = i.item_code
