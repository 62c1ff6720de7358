-- Descendant count and subtree height of each reachable expense category.
WITH cl AS ({expense_category_closure}),
b AS (SELECT ancestor_id AS id, count(*) AS n, max(ancestor_distance) AS h FROM cl WHERE ancestor_id <> -1 GROUP BY 1)
SELECT cl.id, cl.depth, coalesce(b.n, 0) AS descendants, CAST(coalesce(b.h, 0) AS INT) AS subtree_height
FROM cl LEFT JOIN b ON b.id = cl.id WHERE cl.ancestor_id = -1
