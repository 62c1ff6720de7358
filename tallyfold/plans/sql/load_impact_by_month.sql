-- Months restated by the current change batch, from full conversions before and after it.
WITH applied AS MATERIALIZED ({apply_ledger_changes}),
after AS (WITH ledger_txn AS (SELECT * FROM applied) SELECT * FROM ({convert_to_usd})),
b AS (SELECT transaction_id, budget_family_id, date_trunc('month', operation_date)::DATE AS month, amount_usd, true AS has
      FROM ({convert_to_usd}) WHERE operation_type = 'EXPENSE'),
a AS (SELECT transaction_id, budget_family_id, date_trunc('month', operation_date)::DATE AS month, amount_usd, true AS has
      FROM after WHERE operation_type = 'EXPENSE')
SELECT budget_family_id, month,
  count(*) FILTER (WHERE b.has IS NULL) AS added, count(*) FILTER (WHERE a.has IS NULL) AS removed,
  count(*) FILTER (WHERE a.has AND b.has AND a.amount_usd IS DISTINCT FROM b.amount_usd) AS revised,
  coalesce(sum(b.amount_usd), 0) AS expense_before_usd, coalesce(sum(a.amount_usd), 0) AS expense_after_usd,
  round(coalesce(sum(a.amount_usd), 0) - coalesce(sum(b.amount_usd), 0), 2)::DECIMAL(18, 2) AS change_usd
FROM b FULL JOIN a USING (transaction_id, budget_family_id, month)
GROUP BY ALL HAVING added + removed + revised > 0
