-- Each family's five expense categories with the largest dollar spend.
WITH t AS ({convert_to_usd}), g AS (SELECT DISTINCT expense_category_id, name FROM ({category_groups})),
s AS (
  SELECT t.budget_family_id, g.expense_category_id, g.name AS category_name, -sum(t.amount_usd) AS spend_usd
  FROM t JOIN g ON t.budget_object_id = g.expense_category_id WHERE t.operation_type = 'EXPENSE'
  GROUP BY 1, 2, 3 HAVING sum(t.amount_usd) IS NOT NULL
),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY budget_family_id ORDER BY spend_usd DESC, expense_category_id) AS INT) AS rank FROM s)
SELECT budget_family_id, rank, expense_category_id, category_name, spend_usd FROM r WHERE rank <= 5
