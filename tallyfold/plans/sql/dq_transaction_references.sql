-- Live transactions whose currency or category reference is dangling or foreign.
WITH t AS (SELECT * FROM ledger_txn WHERE tombstone IS NULL),
c AS (SELECT id, budget_family_id FROM ledger_currency WHERE tombstone IS NULL),
k AS (SELECT id, object_type, budget_family_id FROM budget_category WHERE tombstone IS NULL),
j AS (
  SELECT t.id, t.budget_family_id AS fam, c.budget_family_id AS cf, k.budget_family_id AS kf,
         CASE t.operation_type WHEN 'EXPENSE' THEN 'EXPENSE_CATEGORY' WHEN 'INCOME' THEN 'INCOME_SOURCE' END AS want
  FROM t LEFT JOIN c ON c.id = t.currency_id
  LEFT JOIN k ON k.id = t.budget_object_id
     AND k.object_type = CASE t.operation_type WHEN 'EXPENSE' THEN 'EXPENSE_CATEGORY' WHEN 'INCOME' THEN 'INCOME_SOURCE' END
)
SELECT id, 'currency' AS check_name FROM j WHERE cf IS NULL
UNION ALL SELECT id, 'category' FROM j WHERE want IS NOT NULL AND kf IS NULL
UNION ALL SELECT id, 'family' FROM j WHERE (cf IS NOT NULL AND cf <> fam) OR (kf IS NOT NULL AND kf <> fam)
