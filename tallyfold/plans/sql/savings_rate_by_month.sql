-- Share of monthly dollar income not spent, for months with income.
SELECT budget_family_id, month, income_usd, expense_usd, net_usd / income_usd AS savings_rate
FROM ({net_cashflow_by_month}) WHERE income_usd > 0
