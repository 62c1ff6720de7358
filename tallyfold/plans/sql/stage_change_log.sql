-- The change log without its load stamp, repeats kept.
SELECT revision_id, action_type, change_object_type, object_id, date FROM ledger_change
