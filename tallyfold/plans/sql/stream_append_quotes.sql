-- One stored quote per time, base and code: the one with the smallest id.
SELECT DISTINCT ON (ts, base_currency_code, currency_code) id, ts, base_currency_code, currency_code, rate
FROM fx_quote ORDER BY ts, base_currency_code, currency_code, id
