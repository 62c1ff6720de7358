-- Monthly absolute dollar spend of every expense category's subtree.
WITH spend AS (
  SELECT budget_family_id, budget_object_id AS id, date_trunc('month', operation_date) AS oper_month, sum(abs(amount_usd)) AS usd
  FROM ({convert_to_usd}) GROUP BY ALL
),
known AS (SELECT expense_category_id AS id, name, depth, count(*) AS copies FROM ({category_groups}) GROUP BY ALL),
shown AS (
  SELECT id, name, depth, copies FROM known
  UNION ALL
  SELECT known.id, above.ancestor_name, upper.depth, known.copies * coalesce(upper.copies, 1)
  FROM known
  JOIN ({expense_category_closure}) above ON above.id = known.id AND above.ancestor_id <> -1
  LEFT JOIN known upper ON upper.id = above.ancestor_id
)
SELECT budget_family_id, oper_month, name AS category_name, depth AS category_depth, sum(usd * copies) AS amount_in_usd
FROM spend JOIN shown USING (id)
GROUP BY ALL
