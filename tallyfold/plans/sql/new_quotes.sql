-- Quotes that both landed rate feeds add to the stored ones, without their ids.
WITH start AS (SELECT min(operation_date)::DATE - 1 AS day FROM ledger_txn WHERE tombstone IS NULL),
wide AS (UNPIVOT fx_wide ON COLUMNS(* EXCLUDE (source_file, Date)) INTO NAME code VALUE text),
fiat AS (
  SELECT Date::DATE AS day, code, arg_max(text, source_file) AS text
  FROM wide LEFT JOIN (SELECT currency_code, max(ts)::DATE AS mark FROM fx_quote WHERE base_currency_code = 'EUR' GROUP BY 1) m ON m.currency_code = code
  WHERE text NOT IN ('N/A', '') AND code <> 'EUR' AND code IN (SELECT currency_code FROM ledger_currency WHERE tombstone IS NULL)
    AND CASE WHEN mark IS NULL THEN Date::DATE >= (SELECT day FROM start) ELSE Date::DATE > mark END
  GROUP BY 1, 2
),
candles AS (SELECT coin, fetched_at, to_ts, unnest(candles) AS c FROM crypto_page WHERE status = 'Success'),
crypto AS (
  SELECT DISTINCT ON (coin, ts) coin, epoch_ms(c.time * 1000) AS ts, TRY_CAST(c.close AS DECIMAL(38, 12)) AS close
  FROM candles LEFT JOIN (SELECT currency_code, max(ts) AS mark FROM fx_quote WHERE base_currency_code = 'USD' GROUP BY 1) m ON m.currency_code = coin
  WHERE regexp_full_match(c.close, '[0-9]+(\.[0-9]+)?') AND TRY_CAST(c.close AS DOUBLE) > 0
    AND CASE WHEN mark IS NULL THEN epoch_ms(c.time * 1000) >= (SELECT day FROM start) ELSE epoch_ms(c.time * 1000) > mark END
  ORDER BY coin, ts, fetched_at DESC, to_ts DESC, close DESC
)
SELECT day::TIMESTAMP AS ts, 'EUR' AS base_currency_code, code AS currency_code, round(text::DECIMAL(38, 12), 2)::DECIMAL(10, 2) AS rate FROM fiat
UNION ALL SELECT ts, 'USD', coin, round(close, 2)::DECIMAL(10, 2) FROM crypto
