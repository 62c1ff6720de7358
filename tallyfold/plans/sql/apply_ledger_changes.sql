-- The transaction table after applying the compacted batch with fetched payloads.
WITH f AS (SELECT DISTINCT ON (id) * FROM ledger_txn_fetch),
c AS (SELECT * FROM ({compact_ledger_changes}) WHERE change_object_type = 'TRANSACTION'),
b AS (SELECT c.object_id AS id, c.is_new, c.is_updated, c.is_deleted, f.id IS NOT NULL AS has, f.* EXCLUDE (id, fetched_at)
      FROM c LEFT JOIN f ON f.id = c.object_id),
j AS (
  SELECT t.*, coalesce(b.is_new AND b.has, false) AS rep,
         coalesce(NOT (b.is_new AND b.has) AND b.is_updated AND b.has, false) AS upd,
         coalesce(NOT (b.is_new AND b.has) AND b.is_deleted, false) AS del,
         b.budget_object_id AS p_budget_object_id, b.user_nuid AS p_user_nuid, b.budget_family_id AS p_budget_family_id,
         b.is_loan_transfer AS p_is_loan_transfer, b.operation_date AS p_operation_date, b.currency_id AS p_currency_id,
         b.operation_type AS p_operation_type, b.account_id AS p_account_id, b.amount AS p_amount, b.comment AS p_comment,
         b.oper_utc_timestamp AS p_oper_utc_timestamp, b.group_id AS p_group_id
  FROM ledger_txn t LEFT JOIN b ON b.id = t.id
)
SELECT id,
  CASE WHEN rep OR upd THEN p_budget_object_id ELSE budget_object_id END AS budget_object_id,
  CASE WHEN rep OR upd THEN p_user_nuid ELSE user_nuid END AS user_nuid,
  CASE WHEN rep OR upd THEN p_budget_family_id ELSE budget_family_id END AS budget_family_id,
  CASE WHEN rep OR upd THEN p_is_loan_transfer ELSE is_loan_transfer END AS is_loan_transfer,
  CASE WHEN rep OR upd THEN p_operation_date ELSE operation_date END AS operation_date,
  CASE WHEN rep OR upd THEN p_currency_id ELSE currency_id END AS currency_id,
  CASE WHEN rep OR upd THEN p_operation_type ELSE operation_type END AS operation_type,
  CASE WHEN rep OR upd THEN p_account_id ELSE account_id END AS account_id,
  CASE WHEN rep OR upd THEN p_amount ELSE amount END AS amount,
  CASE WHEN rep OR upd THEN p_comment ELSE comment END AS comment,
  CASE WHEN rep OR upd THEN p_oper_utc_timestamp ELSE oper_utc_timestamp END AS oper_utc_timestamp,
  CASE WHEN rep OR upd THEN p_group_id ELSE group_id END AS group_id,
  CASE WHEN rep OR upd THEN TIMESTAMP '2022-12-15 03:00:00' ELSE last_modified END AS last_modified,
  CASE WHEN rep THEN NULL WHEN del THEN TIMESTAMP '2022-12-15 03:00:00' ELSE tombstone END AS tombstone
FROM j
UNION ALL
SELECT b.id, b.budget_object_id, b.user_nuid, b.budget_family_id, b.is_loan_transfer, b.operation_date, b.currency_id,
       b.operation_type, b.account_id, b.amount, b.comment, b.oper_utc_timestamp, b.group_id,
       TIMESTAMP '2022-12-15 03:00:00', NULL
FROM b WHERE b.is_new AND b.has AND b.id NOT IN (SELECT id FROM ledger_txn)
