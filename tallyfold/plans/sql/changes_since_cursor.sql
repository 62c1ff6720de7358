-- Distinct changes newer than the stored cursor, with the advanced cursor.
WITH c AS (SELECT coalesce(max(revision_id), -1) AS cur FROM ledger_change WHERE last_modified < TIMESTAMP '2022-12-15 03:00:00'),
b AS (SELECT DISTINCT * FROM ledger_change WHERE revision_id > (SELECT cur FROM c))
SELECT *, (SELECT max(revision_id) FROM b) AS next_cursor FROM b
