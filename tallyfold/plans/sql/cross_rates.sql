-- Per-dollar cross, inverse and direct rates from stored quotes.
-- Rounding is done in integer hundredths so it is exact half-away-from-zero.
WITH q AS (
  SELECT id, ts, base_currency_code AS base, currency_code AS code,
         CAST(round(rate * 100) AS BIGINT) AS c
  FROM fx_quote
)
SELECT a.id AS quote_id, u.id AS usd_quote_id, a.ts, a.code AS currency_code,
       CASE WHEN u.c = 0 THEN NULL
            ELSE CAST(((200 * a.c + u.c) // (2 * u.c)) AS DECIMAL(18,0)) / 100 END AS rate
FROM q a JOIN q u ON a.ts = u.ts AND a.base = u.base AND u.code = 'USD'
WHERE a.base <> 'USD' AND a.code <> 'USD'
UNION ALL
SELECT id, NULL, ts, base,
       CASE WHEN c = 0 THEN NULL
            ELSE CAST(((20000 + c) // (2 * c)) AS DECIMAL(18,0)) / 100 END
FROM q WHERE base <> 'USD' AND code = 'USD'
UNION ALL
SELECT id, NULL, ts, code, CAST(c AS DECIMAL(18,0)) / 100 FROM q WHERE base = 'USD'
