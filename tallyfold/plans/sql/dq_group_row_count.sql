-- Grouped categories against live expense categories.
WITH a AS (SELECT count(*) AS live_categories FROM budget_category WHERE object_type = 'EXPENSE_CATEGORY' AND tombstone IS NULL),
b AS (SELECT count(*) AS grouped_rows FROM ({category_groups}))
SELECT live_categories, grouped_rows, live_categories = grouped_rows AS passed FROM a, b
