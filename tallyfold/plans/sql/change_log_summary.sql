-- Daily landed changes by object type and action, with late arrivals.
WITH r AS (SELECT DISTINCT ON (revision_id) * FROM ledger_change),
l AS (SELECT *, coalesce(date < max(date) OVER (ORDER BY revision_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS late FROM r)
SELECT CAST(date AS DATE) AS day, change_object_type, action_type, count(*) AS changes,
       count(DISTINCT object_id) AS objects, count(*) FILTER (WHERE late) AS late
FROM l GROUP BY 1, 2, 3
