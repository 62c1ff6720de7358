-- Per user and day: events, current run of event days and days since the last event.
WITH e AS (SELECT user_id, CAST(start_time AS DATE) AS day, count(*) AS events FROM ({headache_events}) WHERE start_time IS NOT NULL GROUP BY 1, 2),
c AS (SELECT user_id, CAST(unnest(generate_series(min(day), DATE '2022-12-14', INTERVAL 1 DAY)) AS DATE) AS day FROM e GROUP BY 1),
j AS (SELECT c.user_id, c.day, coalesce(e.events, 0) AS events FROM c LEFT JOIN e USING (user_id, day)),
-- A run's first day is the day after the last quiet day; brute force over earlier rows.
q AS (
  SELECT j.*,
    (SELECT max(k.day) FROM j k WHERE k.user_id = j.user_id AND k.day <= j.day AND k.events = 0) AS last_quiet,
    (SELECT max(k.day) FROM j k WHERE k.user_id = j.user_id AND k.day <= j.day AND k.events > 0) AS last_event,
    (SELECT min(k.day) FROM j k WHERE k.user_id = j.user_id) AS first_day
  FROM j
)
SELECT user_id, day, events,
  CAST(CASE WHEN events > 0 THEN day - coalesce(last_quiet, first_day - 1) ELSE 0 END AS INT) AS event_streak,
  CAST(day - last_event AS INT) AS days_since_event
FROM q
