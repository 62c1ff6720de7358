-- Days where a daily per-dollar rate moved by more than 20% from the day before.
WITH d AS ({daily_rates}),
p AS (SELECT *, lag(rate) OVER (PARTITION BY currency_code ORDER BY date_day) AS prev_rate FROM d)
SELECT currency_code, date_day, prev_rate, rate, CAST(rate AS DOUBLE) / CAST(prev_rate AS DOUBLE) - 1 AS relative_change
FROM p WHERE prev_rate > 0 AND abs(CAST(rate AS DOUBLE) / CAST(prev_rate AS DOUBLE) - 1) > 0.2
