-- Newest quote and index month against their allowed age.
SELECT 'quotes' AS model, max(ts) AS newest, TIMESTAMP '2022-12-14 00:00:00' AS "limit",
       coalesce(max(ts) < TIMESTAMP '2022-12-14 00:00:00', true) AS stale, 'warn' AS severity FROM fx_quote
UNION ALL
SELECT 'index', max(date), TIMESTAMP '2022-10-15 00:00:00', coalesce(max(date) < TIMESTAMP '2022-10-15 00:00:00', true), 'warn'
FROM ({cpi_load})
