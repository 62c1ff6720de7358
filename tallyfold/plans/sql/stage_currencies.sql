-- Live currencies with the key renamed.
SELECT id AS currency_id, user_name, currency_code, exchange_rate, budget_family_id, is_default, is_autoupdate, is_hidden
FROM ledger_currency WHERE tombstone IS NULL
