-- Live transactions with renamed keys and amounts in major units.
SELECT id AS transaction_id, budget_object_id, user_nuid AS user_id, budget_family_id, is_loan_transfer,
       operation_date, currency_id, operation_type, account_id,
       CAST(amount AS DECIMAL(20,0)) / 100 AS amount, comment, group_id
FROM ledger_txn WHERE tombstone IS NULL
