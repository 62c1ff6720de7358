-- How often each drug as written was reported to help.
SELECT drug_type, count(*) FILTER (WHERE drug_used) AS uses, count(*) FILTER (WHERE drug_used AND drug_helped) AS helped,
  CASE WHEN count(*) FILTER (WHERE drug_used) > 0 THEN (count(*) FILTER (WHERE drug_used AND drug_helped)) / (count(*) FILTER (WHERE drug_used)) END AS helped_share,
  count(DISTINCT user_id) FILTER (WHERE drug_used) AS users
FROM ({headache_events}) GROUP BY 1
