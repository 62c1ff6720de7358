-- Live transactions with live currencies, in dollars at the day's rate.
WITH dr AS ({daily_rates}),
t AS (
  SELECT id, budget_object_id, user_nuid, budget_family_id, is_loan_transfer, operation_date,
         currency_id, operation_type, account_id, amount, comment, group_id
  FROM ledger_txn WHERE tombstone IS NULL
),
c AS (SELECT id, currency_code FROM ledger_currency WHERE tombstone IS NULL)
SELECT t.id AS transaction_id, t.budget_object_id, t.user_nuid AS user_id, t.budget_family_id,
       t.is_loan_transfer, t.operation_date, t.operation_type, t.account_id,
       CASE WHEN c.currency_code = 'USD' THEN t.amount / 100.0
            WHEN dr.rate <> 0 THEN (t.amount / 100.0) / CAST(dr.rate AS DOUBLE) END AS amount_usd,
       t.comment, t.group_id
FROM t JOIN c ON t.currency_id = c.id
LEFT JOIN dr ON dr.currency_code = c.currency_code AND dr.date_day = CAST(t.operation_date AS DATE)
