-- Full or incremental ledger load.
WITH s AS (SELECT max(revision_id) AS cursor, max(last_modified) AS newest_load
           FROM ledger_change WHERE last_modified < TIMESTAMP '2022-12-15 03:00:00'),
a AS (SELECT *, CAST(floor(epoch_us(TIMESTAMP '2022-12-15 03:00:00' - newest_load) / 86400000000) AS INT) AS age_days FROM s)
SELECT CASE WHEN cursor IS NULL OR newest_load IS NULL OR age_days >= 30 THEN 'full' ELSE 'incremental' END AS mode,
       cursor, newest_load, age_days FROM a
