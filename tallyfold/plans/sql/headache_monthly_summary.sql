-- Per user and month: events, event days, medicated and helped events.
SELECT user_id, CAST(date_trunc('month', start_time) AS DATE) AS month, count(*) AS events,
  count(DISTINCT CAST(start_time AS DATE)) AS event_days, count(*) FILTER (WHERE drug_used) AS medicated,
  count(*) FILTER (WHERE drug_helped) AS helped,
  CASE WHEN count(*) FILTER (WHERE drug_used) > 0 THEN (count(*) FILTER (WHERE drug_helped)) / (count(*) FILTER (WHERE drug_used)) END AS helped_share
FROM ({headache_events}) WHERE start_time IS NOT NULL GROUP BY 1, 2
