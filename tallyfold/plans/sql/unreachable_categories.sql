-- Live categories no chain of live parents of their kind connects to a root, by walking up each chain.
WITH RECURSIVE n AS (
  SELECT id, name, parent_id, budget_family_id, object_type FROM budget_category
  WHERE tombstone IS NULL AND object_type IN ('EXPENSE_CATEGORY', 'INCOME_SOURCE')
),
up(start, cur, nxt, seen, done, missing, cyc) AS (
  SELECT id, id, parent_id, [id], false, NULL::BIGINT, false FROM n
  UNION ALL
  SELECT u.start, p.id, p.parent_id, list_append(u.seen, p.id), false, NULL, false
  FROM up u JOIN n s ON s.id = u.start
  JOIN n p ON p.id = u.nxt AND p.object_type = s.object_type AND p.budget_family_id = s.budget_family_id
  WHERE u.nxt <> -1 AND NOT list_contains(u.seen, u.nxt)
),
last AS (SELECT start, arg_max(nxt, len(seen)) AS nxt, arg_max(seen, len(seen)) AS seen FROM up GROUP BY start)
SELECT s.id, s.object_type, s.budget_family_id, s.name,
       CASE WHEN list_contains(l.seen, l.nxt) THEN 'cycle' ELSE 'missing_parent' END AS reason,
       CASE WHEN list_contains(l.seen, l.nxt) THEN NULL ELSE l.nxt END AS first_missing_parent
FROM last l JOIN n s ON s.id = l.start
WHERE l.nxt <> -1
