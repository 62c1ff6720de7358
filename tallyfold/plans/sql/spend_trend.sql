-- Nominal and real spend per family, month and reporting group.
SELECT budget_family_id, CAST(date_trunc('month', operation_date) AS DATE) AS month, category_group,
       count(*) AS transactions, sum(amount_usd) AS nominal_usd, sum(amount_in_usd_adjusted) AS real_usd
FROM ({expenses_mart}) GROUP BY 1, 2, 3
