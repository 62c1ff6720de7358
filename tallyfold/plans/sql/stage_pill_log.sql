-- Typed pill intake entries.
SELECT poll_id, user_id, poll_ts, drug_type, CASE WHEN regexp_full_match(trim(drug_dose), '[+-]?[0-9]+') THEN TRY_CAST(trim(drug_dose) AS INTEGER) END AS drug_dose, drug_purpose
FROM ({diary_entries}) WHERE poll_name = 'pill_log'
