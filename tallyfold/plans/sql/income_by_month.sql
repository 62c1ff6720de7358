-- Monthly dollar income of every income source's subtree, per family.
WITH cl AS ({income_source_closure}), t AS ({convert_to_usd}),
own AS (SELECT id, name, depth FROM cl WHERE ancestor_id = -1),
b AS (SELECT cl.id AS node_id, o.name AS category_name, o.depth AS category_depth
      FROM cl JOIN own o ON o.id = CASE WHEN cl.ancestor_id = -1 THEN cl.id ELSE cl.ancestor_id END)
SELECT t.budget_family_id, CAST(date_trunc('month', t.operation_date) AS DATE) AS month, b.category_name, b.category_depth,
       count(*) AS transactions, sum(t.amount_usd) AS amount_usd
FROM t JOIN b ON t.budget_object_id = b.node_id WHERE t.operation_type = 'INCOME' GROUP BY 1, 2, 3, 4
