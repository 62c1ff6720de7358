-- Monthly event days per user against the same month a year earlier.
WITH d AS (SELECT DISTINCT user_id, CAST(start_time AS DATE) AS day FROM ({headache_events}) WHERE start_time IS NOT NULL),
m AS (SELECT user_id, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS n FROM d GROUP BY 1, 2),
c AS (SELECT user_id, CAST(unnest(generate_series(min(month), DATE '2022-12-01', INTERVAL 1 MONTH)) AS DATE) AS month FROM m GROUP BY 1),
f AS (SELECT c.user_id, c.month, coalesce(m.n, 0) AS event_days FROM c LEFT JOIN m USING (user_id, month))
SELECT a.user_id, a.month, a.event_days, b.event_days AS prior_event_days, a.event_days - b.event_days AS change
FROM f a LEFT JOIN f b ON b.user_id = a.user_id AND b.month = a.month - INTERVAL 12 MONTH
