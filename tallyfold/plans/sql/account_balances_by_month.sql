-- Month-end balances of accounts per currency, every month from the first transaction on.
WITH t AS (
  SELECT budget_family_id, account_id, currency_id, CAST(date_trunc('month', operation_date) AS DATE) AS month, amount
  FROM ledger_txn WHERE tombstone IS NULL AND operation_date < TIMESTAMP '2023-01-01'
),
firsts AS (SELECT budget_family_id, account_id, currency_id, min(month) AS first FROM t GROUP BY ALL),
spine AS (
  SELECT budget_family_id, account_id, currency_id,
         CAST(unnest(generate_series(CAST(first AS TIMESTAMP), TIMESTAMP '2022-12-01', INTERVAL 1 MONTH)) AS DATE) AS month
  FROM firsts
),
sums AS (
  SELECT s.budget_family_id, s.account_id, s.currency_id, s.month, count(t.amount) AS transactions, coalesce(sum(t.amount), 0) AS change
  FROM spine s LEFT JOIN t USING (budget_family_id, account_id, currency_id, month) GROUP BY ALL
)
SELECT budget_family_id, account_id, currency_id, month, a.name AS account_name, transactions, change / 100.0 AS change,
       sum(change) OVER (PARTITION BY budget_family_id, account_id, currency_id ORDER BY month) / 100.0 AS balance
FROM (SELECT * FROM sums) LEFT JOIN (SELECT id, name FROM ledger_account WHERE tombstone IS NULL) a ON a.id = account_id
