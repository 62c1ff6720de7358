-- Fetched payloads checked against the declared rules, first failure as reason.
WITH k AS (
  SELECT id, count(DISTINCT (budget_object_id, user_nuid, budget_family_id, is_loan_transfer, operation_date, currency_id,
                             operation_type, account_id, amount, comment, oper_utc_timestamp, group_id)) AS n
  FROM ledger_txn_fetch WHERE id IS NOT NULL GROUP BY id
),
r AS (
  SELECT f.id, f.fetched_at,
    CASE WHEN f.id IS NULL THEN 'null_key'
         WHEN f.operation_type IS NULL OR f.operation_type NOT IN ('EXPENSE', 'INCOME', 'MOVE', 'CHANGE') THEN 'bad_enum'
         WHEN f.budget_object_id IS NULL OR f.currency_id IS NULL OR f.amount IS NULL OR f.operation_date IS NULL THEN 'null_field'
         WHEN length(f.comment) > 65535 THEN 'too_long'
         WHEN k.n > 1 THEN 'key_conflict' END AS reason
  FROM ledger_txn_fetch f LEFT JOIN k ON k.id = f.id
)
SELECT id, fetched_at, reason IS NULL AS valid, reason FROM r
