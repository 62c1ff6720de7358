-- Ancestor closure of live expense categories by a recursive walk from the roots.
WITH RECURSIVE n AS (
  SELECT id, name, parent_id, budget_family_id FROM budget_category
  WHERE object_type = 'EXPENSE_CATEGORY' AND tombstone IS NULL
),
walk(id, name, budget_family_id, depth, anc_ids, anc_names) AS (
  SELECT id, name, budget_family_id, 1, [CAST(-1 AS BIGINT)], ['__NO_PARENT__'] FROM n WHERE parent_id = -1
  UNION ALL
  SELECT c.id, c.name, c.budget_family_id, w.depth + 1,
         list_append(w.anc_ids, w.id), list_append(w.anc_names, w.name)
  FROM n c JOIN walk w ON c.parent_id = w.id AND c.budget_family_id = w.budget_family_id
)
SELECT id, name, budget_family_id, depth,
       anc_ids[i] AS ancestor_id, depth - i + 1 AS ancestor_distance, anc_names[i] AS ancestor_name
FROM walk, range(1, depth + 1) r(i)
