-- Every declared assertion with its failure count, severity and status.
WITH idx AS ({cpi_load}),
cl AS ({expense_category_closure}),
g AS ({category_groups}),
lab AS ({labelled_cpi}),
live AS (SELECT id, name FROM budget_category WHERE object_type = 'EXPENSE_CATEGORY' AND tombstone IS NULL),
r(model, check_name, failures, severity) AS (
  SELECT 'quotes', 'compound_unique(ts,currency_code)', (SELECT count(*) FROM (SELECT 1 FROM fx_quote WHERE ts IS NOT NULL AND currency_code IS NOT NULL GROUP BY ts, currency_code HAVING count(*) > 1)), 'error'
  UNION ALL SELECT 'quotes', 'recency(ts)', (SELECT CASE WHEN max(ts) IS NULL OR max(ts) < TIMESTAMP '2022-12-14 00:00:00' THEN 1 ELSE 0 END FROM fx_quote), 'warn'
  UNION ALL SELECT 'quotes', 'not_null(id)', (SELECT count(*) FROM fx_quote WHERE id IS NULL), 'error'
  UNION ALL SELECT 'quotes', 'unique(id)', (SELECT count(*) FROM (SELECT 1 FROM fx_quote WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)), 'error'
  UNION ALL SELECT 'quotes', 'not_null(ts)', (SELECT count(*) FROM fx_quote WHERE ts IS NULL), 'error'
  UNION ALL SELECT 'quotes', 'not_null(base_currency_code)', (SELECT count(*) FROM fx_quote WHERE base_currency_code IS NULL), 'error'
  UNION ALL SELECT 'quotes', 'not_null(currency_code)', (SELECT count(*) FROM fx_quote WHERE currency_code IS NULL), 'error'
  UNION ALL SELECT 'quotes', 'not_null(rate)', (SELECT count(*) FROM fx_quote WHERE rate IS NULL), 'error'
  UNION ALL SELECT 'quotes', 'length_3(base_currency_code)', (SELECT count(*) FROM fx_quote WHERE length(base_currency_code) <> 3), 'error'
  UNION ALL SELECT 'quotes', 'length_3(currency_code)', (SELECT count(*) FROM fx_quote WHERE length(currency_code) <> 3), 'error'
  UNION ALL SELECT 'index', 'compound_unique(date,area_code,item_code)', (SELECT count(*) FROM (SELECT 1 FROM idx GROUP BY date, area_code, item_code HAVING count(*) > 1)), 'error'
  UNION ALL SELECT 'index', 'recency(date)', (SELECT CASE WHEN max(date) IS NULL OR max(date) < TIMESTAMP '2022-10-15 00:00:00' THEN 1 ELSE 0 END FROM idx), 'warn'
  UNION ALL SELECT 'index', 'not_null(date)', (SELECT count(*) FROM idx WHERE date IS NULL), 'error'
  UNION ALL SELECT 'index', 'not_null(area_code)', (SELECT count(*) FROM idx WHERE area_code IS NULL), 'error'
  UNION ALL SELECT 'index', 'not_null(item_code)', (SELECT count(*) FROM idx WHERE item_code IS NULL), 'error'
  UNION ALL SELECT 'index', 'not_null(value)', (SELECT count(*) FROM idx WHERE value IS NULL), 'error'
  UNION ALL SELECT 'closure', 'relationship(id)', (SELECT count(*) FROM cl WHERE id IS NOT NULL AND id NOT IN (SELECT id FROM live)), 'error'
  UNION ALL SELECT 'closure', 'relationship(name)', (SELECT count(*) FROM cl WHERE name IS NOT NULL AND name NOT IN (SELECT name FROM live)), 'error'
  UNION ALL SELECT 'closure', 'expression_ge_1(depth)', (SELECT count(*) FROM cl WHERE depth < 1), 'error'
  UNION ALL SELECT 'closure', 'expression_ge_1(ancestor_distance)', (SELECT count(*) FROM cl WHERE ancestor_distance < 1), 'error'
  UNION ALL SELECT 'closure', 'relationship_where(ancestor_id)', (SELECT count(*) FROM cl WHERE ancestor_id <> -1 AND ancestor_id NOT IN (SELECT id FROM live)), 'error'
  UNION ALL SELECT 'closure', 'relationship_where(ancestor_name)', (SELECT count(*) FROM cl WHERE ancestor_id <> -1 AND ancestor_name IS NOT NULL AND ancestor_name NOT IN (SELECT name FROM live)), 'error'
  UNION ALL SELECT 'groups', 'unique(expense_category_id)', (SELECT count(*) FROM (SELECT 1 FROM g GROUP BY expense_category_id HAVING count(*) > 1)), 'error'
  UNION ALL SELECT 'groups', 'row_count_equal()', (SELECT CASE WHEN (SELECT count(*) FROM g) = (SELECT count(*) FROM live) THEN 0 ELSE 1 END), 'error'
  UNION ALL SELECT 'groups', 'relationship(expense_category_id)', (SELECT count(*) FROM g WHERE expense_category_id NOT IN (SELECT id FROM live)), 'error'
  UNION ALL SELECT 'groups', 'relationship(name)', (SELECT count(*) FROM g WHERE name IS NOT NULL AND name NOT IN (SELECT name FROM live)), 'error'
  UNION ALL SELECT 'groups', 'expression_ge_1(depth)', (SELECT count(*) FROM g WHERE depth < 1), 'error'
  UNION ALL SELECT 'groups', 'not_null(category_group)', (SELECT count(*) FROM g WHERE category_group IS NULL), 'error'
  UNION ALL SELECT 'groups', 'relationship(category_group)', (SELECT count(*) FROM g WHERE category_group IS NOT NULL AND category_group NOT IN (SELECT category_group FROM category_group_map)), 'error'
  UNION ALL SELECT 'labelled', 'not_null(area_name)', (SELECT count(*) FROM lab WHERE area_name IS NULL), 'error'
  UNION ALL SELECT 'labelled', 'not_null(item_name)', (SELECT count(*) FROM lab WHERE item_name IS NULL), 'error'
)
SELECT model, check_name, CAST(failures AS BIGINT) AS failures, severity,
       CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status
FROM r
