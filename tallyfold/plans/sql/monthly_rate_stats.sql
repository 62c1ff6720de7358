-- Monthly level and volatility of daily per-dollar rates.
SELECT currency_code, CAST(date_trunc('month', date_day) AS DATE) AS month, count(*) AS days,
       min(rate) AS min_rate, max(rate) AS max_rate, avg(CAST(rate AS DOUBLE)) AS avg_rate,
       CASE WHEN count(*) > 1 THEN stddev_samp(CAST(rate AS DOUBLE)) END AS std_rate
FROM ({daily_rates}) GROUP BY 1, 2
