-- Daily pill intakes and total dose per user and drug.
SELECT user_id, CAST(poll_ts AS DATE) AS day, drug_type, count(*) AS intakes, sum(drug_dose) AS total_dose
FROM ({stage_pill_log}) GROUP BY 1, 2, 3
