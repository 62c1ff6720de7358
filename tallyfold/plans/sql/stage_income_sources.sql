-- Live income sources with the key renamed.
SELECT id AS income_source_id, parent_id, budget_family_id, object_type, name, is_hidden, sort
FROM budget_category WHERE tombstone IS NULL AND object_type = 'INCOME_SOURCE'
