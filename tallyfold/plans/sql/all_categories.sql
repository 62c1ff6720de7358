-- Both live category trees, whole-row repeats once.
SELECT DISTINCT id AS category_id, name AS category_name, parent_id, object_type
FROM budget_category WHERE tombstone IS NULL AND object_type IN ('EXPENSE_CATEGORY', 'INCOME_SOURCE')
