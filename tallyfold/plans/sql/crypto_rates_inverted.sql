-- Dollar-based quotes restated as coins per dollar at ten places.
SELECT id AS quote_id, ts, currency_code,
       CASE WHEN rate = 0 THEN NULL ELSE round(CAST(1 AS DECIMAL(38,20)) / CAST(rate AS DECIMAL(38,20)), 10) END AS rate
FROM fx_quote WHERE base_currency_code = 'USD'
