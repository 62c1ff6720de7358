-- Stretches of more than three days between a currency's quote dates.
WITH d AS (SELECT DISTINCT currency_code, CAST(ts AS DATE) AS d FROM ({cross_rates})),
n AS (SELECT currency_code, d, lead(d) OVER (PARTITION BY currency_code ORDER BY d) AS nd FROM d)
SELECT currency_code, d AS gap_start, nd AS gap_end, CAST(nd - d AS INT) AS gap_days FROM n WHERE nd - d > 3
