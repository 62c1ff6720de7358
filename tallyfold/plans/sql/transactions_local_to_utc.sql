-- Staged transactions with operation times read as New York wall-clock time, in UTC.
SELECT transaction_id, budget_object_id, user_id, budget_family_id, is_loan_transfer,
       timezone('UTC', timezone('America/New_York', operation_date)) AS operation_date,
       currency_id, operation_type, account_id, amount, comment, group_id
FROM ({stage_transactions})
