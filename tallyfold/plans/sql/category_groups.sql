-- Nearest mapped group per reachable expense category (ties kept).
WITH cl AS ({expense_category_closure}),
cand AS (
  SELECT id, name, depth, name AS cname, 0 AS dist FROM cl WHERE ancestor_id = -1
  UNION ALL
  SELECT id, name, depth, ancestor_name, ancestor_distance FROM cl
),
m AS (SELECT cand.*, g.category_group FROM cand JOIN (SELECT DISTINCT * FROM category_group_map) g ON g.name = cand.cname),
b AS (SELECT id, min(dist) AS md FROM m GROUP BY id)
SELECT DISTINCT m.id AS expense_category_id, m.name, m.depth, m.category_group
FROM m JOIN b ON m.id = b.id AND m.dist = b.md
