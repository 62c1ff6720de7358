-- Each budgeted category and month against the spend of its subtree.
WITH b AS (
  SELECT category_id, CAST(date_trunc('month', month) AS DATE) AS month, budget_family_id, amount / 100.0 AS budget_usd
  FROM category_budget
  QUALIFY row_number() OVER (PARTITION BY category_id, date_trunc('month', month) ORDER BY set_at DESC NULLS LAST, id DESC) = 1
),
n AS (SELECT DISTINCT id, name FROM ({expense_category_closure})),
s AS (SELECT category_id, CAST(oper_month AS DATE) AS month, amount_usd FROM ({expenses_by_category_id_by_month})),
j AS (
  SELECT b.*, n.name AS category_name,
         CASE WHEN n.id IS NOT NULL THEN CASE WHEN s.category_id IS NULL THEN 0 ELSE -s.amount_usd END END AS spent_usd
  FROM b LEFT JOIN n ON n.id = b.category_id LEFT JOIN s ON s.category_id = b.category_id AND s.month = b.month
)
SELECT category_id, month, budget_family_id, category_name, budget_usd, spent_usd, budget_usd - spent_usd AS variance_usd,
       CASE WHEN budget_usd <> 0 THEN spent_usd / budget_usd END AS used_share
FROM j
