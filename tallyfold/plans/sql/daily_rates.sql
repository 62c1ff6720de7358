-- Forward-filled per-dollar rate for every calendar day within the quote span.
WITH cr AS ({cross_rates}),
iv AS (
  SELECT currency_code, rate, ts AS vf,
         coalesce(lead(ts) OVER (PARTITION BY currency_code ORDER BY ts, quote_id, usd_quote_id),
                  TIMESTAMP '2023-01-01 00:00:00') AS vt
  FROM cr
),
span AS (
  SELECT CAST(CASE WHEN min(ts) = date_trunc('day', min(ts)) THEN min(ts) ELSE date_trunc('day', min(ts)) + INTERVAL 1 DAY END AS DATE) AS d0,
         CAST(date_trunc('day', max(ts)) AS DATE) AS d1
  FROM cr
),
days AS (
  SELECT CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS date_day FROM span
)
SELECT d.date_day, iv.currency_code, iv.rate
FROM days d JOIN iv ON CAST(d.date_day AS TIMESTAMP) >= iv.vf AND CAST(d.date_day AS TIMESTAMP) < iv.vt
