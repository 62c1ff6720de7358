-- Dollar value of each family's balances at the end of every month.
WITH b AS (
  SELECT budget_family_id, month, currency_id, sum(balance) AS balance FROM ({account_balances_by_month}) GROUP BY ALL
),
dr AS ({daily_rates}),
v AS (
  SELECT b.budget_family_id, b.month,
         CASE WHEN c.currency_code = 'USD' THEN b.balance WHEN dr.rate <> 0 THEN b.balance / CAST(dr.rate AS DOUBLE) END AS usd
  FROM b LEFT JOIN ledger_currency c ON c.id = b.currency_id AND c.tombstone IS NULL
  LEFT JOIN dr ON dr.currency_code = c.currency_code AND dr.date_day = least(last_day(b.month), DATE '2022-12-15')
)
SELECT budget_family_id, month, sum(usd) AS net_worth_usd, count(*) AS currencies, count(*) - count(usd) AS unvalued
FROM v GROUP BY ALL
