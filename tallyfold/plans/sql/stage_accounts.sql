SELECT * EXCLUDE (last_modified, tombstone) FROM ledger_account WHERE tombstone IS NULL
