-- Live transactions entered more than once under the same entry key.
SELECT budget_family_id, user_nuid, budget_object_id, account_id, operation_type, amount, operation_date,
       count(*) AS copies, min(id) AS first_id, max(id) AS last_id
FROM ledger_txn WHERE tombstone IS NULL
GROUP BY 1, 2, 3, 4, 5, 6, 7 HAVING count(*) > 1
