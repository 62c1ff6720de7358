SELECT id AS tag_id, * EXCLUDE (id, last_modified, tombstone) FROM ledger_tag WHERE tombstone IS NULL
