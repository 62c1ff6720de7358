-- Objects that differ between the loaded tables and the source's snapshot, compared field by field.
WITH l AS (SELECT * FROM ({ledger_dimension_load}) WHERE tombstone IS NULL),
s AS (SELECT * FROM ({ledger_dimension_reload})),
j AS (
  SELECT coalesce(l.object_type, s.object_type) AS object_type, coalesce(l.id, s.id) AS id,
    CASE WHEN l.id IS NULL THEN 'missing' WHEN s.id IS NULL THEN 'surplus' ELSE 'changed' END AS difference,
    concat_ws(',',
      CASE WHEN l.budget_family_id IS DISTINCT FROM s.budget_family_id THEN 'budget_family_id' END,
      CASE WHEN l.currency_code IS DISTINCT FROM s.currency_code THEN 'currency_code' END,
      CASE WHEN l.is_hidden IS DISTINCT FROM s.is_hidden THEN 'is_hidden' END,
      CASE WHEN l.name IS DISTINCT FROM s.name THEN 'name' END,
      CASE WHEN l.parent_id IS DISTINCT FROM s.parent_id THEN 'parent_id' END,
      CASE WHEN l.sort IS DISTINCT FROM s.sort THEN 'sort' END) AS fields
  FROM l FULL JOIN s ON l.object_type = s.object_type AND l.id = s.id
)
SELECT object_type, id, difference, CASE WHEN difference = 'changed' THEN fields END AS fields
FROM j WHERE difference <> 'changed' OR fields <> ''
