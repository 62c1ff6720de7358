-- Stored quotes that break a column assertion.
SELECT id, 'not_null_id' AS check_name FROM fx_quote WHERE id IS NULL
UNION SELECT id, 'not_null_ts' FROM fx_quote WHERE ts IS NULL
UNION SELECT id, 'not_null_base_currency_code' FROM fx_quote WHERE base_currency_code IS NULL
UNION SELECT id, 'not_null_currency_code' FROM fx_quote WHERE currency_code IS NULL
UNION SELECT id, 'not_null_rate' FROM fx_quote WHERE rate IS NULL
UNION SELECT id, 'length_3_base_currency_code' FROM fx_quote WHERE length(base_currency_code) <> 3
UNION SELECT id, 'length_3_currency_code' FROM fx_quote WHERE length(currency_code) <> 3
UNION SELECT q.id, 'compound_unique' FROM fx_quote q JOIN (
  SELECT ts, currency_code FROM fx_quote WHERE ts IS NOT NULL AND currency_code IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
) d ON d.ts = q.ts AND d.currency_code = q.currency_code
UNION SELECT id, 'unique_id' FROM fx_quote WHERE id IN (SELECT id FROM fx_quote GROUP BY id HAVING count(*) > 1)
