-- The source's snapshot as the new state of categories, currencies, accounts and tags.
SELECT DISTINCT object_type, id, budget_family_id, parent_id, name, is_hidden, sort, currency_code,
       TIMESTAMP '2022-12-16 03:00:00' AS last_modified, NULL::TIMESTAMP AS tombstone
FROM ledger_snapshot WHERE object_type IN ('EXPENSE_CATEGORY', 'INCOME_SOURCE', 'CURRENCY', 'ACCOUNT', 'BUDGET_TAGS')
