-- Categories, currencies, accounts and tags after the current change batch.
WITH stored AS (
  SELECT object_type, id, budget_family_id, parent_id, name, is_hidden, sort, NULL AS currency_code, last_modified, tombstone FROM budget_category
  UNION ALL SELECT 'CURRENCY', id, budget_family_id, NULL, user_name, is_hidden, NULL, currency_code, last_modified, tombstone FROM ledger_currency
  UNION ALL SELECT 'ACCOUNT', id, budget_family_id, NULL, name, is_hidden, sort, NULL, last_modified, tombstone FROM ledger_account
  UNION ALL SELECT 'BUDGET_TAGS', id, budget_family_id, parent_id, name, is_hidden, sort, NULL, last_modified, tombstone FROM ledger_tag
),
changed AS (
  SELECT c.*, p.id IS NOT NULL AS has, p.budget_family_id AS f, p.parent_id AS p, p.name AS n, p.is_hidden AS h, p.sort AS s, p.currency_code AS cc
  FROM ({compact_ledger_changes}) c LEFT JOIN (SELECT DISTINCT * FROM ledger_snapshot) p ON p.object_type = change_object_type AND p.id = object_id
  WHERE change_object_type IN ('EXPENSE_CATEGORY', 'INCOME_SOURCE', 'CURRENCY', 'ACCOUNT', 'BUDGET_TAGS')
),
joined AS (
  SELECT coalesce(object_type, change_object_type) AS object_type, coalesce(id, object_id) AS id,
         coalesce(is_new AND has, false) AS fresh, coalesce((is_new OR is_updated) AND has, false) AS replaced, coalesce(is_deleted, false) AS gone,
         stored.* EXCLUDE (object_type, id), f, p, n, h, s, cc
  FROM stored FULL JOIN changed ON object_type = change_object_type AND id = object_id
  WHERE id IS NOT NULL OR is_new AND has
)
SELECT object_type, id,
  CASE WHEN replaced THEN f ELSE budget_family_id END AS budget_family_id,
  CASE WHEN replaced THEN p ELSE parent_id END AS parent_id,
  CASE WHEN replaced THEN n ELSE name END AS name,
  CASE WHEN replaced THEN h ELSE is_hidden END AS is_hidden,
  CASE WHEN replaced THEN s ELSE sort END AS sort,
  CASE WHEN replaced THEN cc ELSE currency_code END AS currency_code,
  CASE WHEN replaced THEN TIMESTAMP '2022-12-16 03:00:00' ELSE last_modified END AS last_modified,
  CASE WHEN fresh THEN NULL WHEN gone THEN TIMESTAMP '2022-12-16 03:00:00' ELSE tombstone END AS tombstone
FROM joined
