-- Live transactions with live currencies, valued with the last quote not after their time.
WITH r AS (
  SELECT currency_code, ts, rate FROM ({cross_rates})
  QUALIFY row_number() OVER (PARTITION BY currency_code, ts ORDER BY quote_id DESC, usd_quote_id DESC NULLS LAST) = 1
),
t AS (
  SELECT t.id, c.currency_code, t.operation_date, t.amount / 100.0 AS amount
  FROM ledger_txn t JOIN ledger_currency c ON c.id = t.currency_id AND c.tombstone IS NULL WHERE t.tombstone IS NULL
)
SELECT t.id AS transaction_id, t.currency_code, t.operation_date, r.ts AS quote_ts, r.rate,
       date_sub('hour', r.ts, t.operation_date) AS quote_age_hours,
       CASE WHEN t.currency_code = 'USD' THEN t.amount WHEN r.rate <> 0 THEN t.amount / CAST(r.rate AS DOUBLE) END AS amount_usd
FROM t ASOF LEFT JOIN (SELECT * FROM r WHERE currency_code <> 'USD') r ON t.currency_code = r.currency_code AND t.operation_date >= r.ts
