-- Live expense transactions the expense mart drops or cannot value.
WITH t AS (SELECT * FROM ledger_txn WHERE tombstone IS NULL AND operation_type = 'EXPENSE'),
c AS (SELECT id, currency_code FROM ledger_currency WHERE tombstone IS NULL),
g AS (SELECT DISTINCT expense_category_id FROM ({category_groups})),
dr AS ({daily_rates}),
j AS (
  SELECT t.id, t.budget_family_id, t.operation_date,
    CASE WHEN c.id IS NULL THEN 'currency_not_live'
         WHEN g.expense_category_id IS NULL THEN 'category_not_reachable'
         WHEN coalesce(c.currency_code = 'USD', false) = false AND (dr.rate IS NULL OR dr.rate = 0) THEN 'no_rate' END AS reason
  FROM t LEFT JOIN c ON c.id = t.currency_id
  LEFT JOIN g ON g.expense_category_id = t.budget_object_id
  LEFT JOIN dr ON dr.currency_code = c.currency_code AND dr.date_day = CAST(t.operation_date AS DATE)
)
SELECT * FROM j WHERE reason IS NOT NULL
