-- Monthly spending per family and native currency with its dollar value.
WITH t AS ({stage_transactions}), c AS (SELECT id, currency_code FROM ledger_currency WHERE tombstone IS NULL),
u AS ({convert_to_usd})
SELECT t.budget_family_id, CAST(date_trunc('month', t.operation_date) AS DATE) AS month, c.currency_code,
       CAST(sum(t.amount) AS DECIMAL(26,2)) AS native_amount, sum(u.amount_usd) AS usd_amount,
       count(*) FILTER (WHERE u.amount_usd IS NULL) AS n_unconverted
FROM t JOIN c ON c.id = t.currency_id JOIN u ON u.transaction_id = t.transaction_id
WHERE t.operation_type = 'EXPENSE' GROUP BY 1, 2, 3
