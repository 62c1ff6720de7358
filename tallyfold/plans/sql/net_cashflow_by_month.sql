-- Income, expenses and balance per family and month.
WITH t AS (SELECT * FROM ({convert_to_usd}) WHERE operation_type IN ('INCOME', 'EXPENSE')),
a AS (
  SELECT budget_family_id, CAST(date_trunc('month', operation_date) AS DATE) AS month,
         coalesce(sum(CASE WHEN operation_type = 'INCOME' THEN amount_usd END), 0) AS income_usd,
         coalesce(sum(CASE WHEN operation_type = 'EXPENSE' THEN amount_usd END), 0) AS expense_usd,
         count(*) FILTER (WHERE amount_usd IS NULL) AS unconverted
  FROM t GROUP BY 1, 2
)
SELECT budget_family_id, month, income_usd, expense_usd, income_usd + expense_usd AS net_usd, unconverted FROM a
