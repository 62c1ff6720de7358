-- One flag set per changed object; the fold CREATE/UPDATE/DELETE in closed form.
WITH b AS (SELECT * EXCLUDE (next_cursor) FROM ({changes_since_cursor})),
m AS (
  SELECT *, coalesce(last_value(CASE WHEN action_type IN ('CREATE', 'DELETE') THEN action_type END IGNORE NULLS)
            OVER (PARTITION BY change_object_type, object_id ORDER BY date, revision_id
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 'CREATE', false) AS new_before
  FROM b
)
SELECT change_object_type, object_id,
  coalesce(arg_max(action_type, (date, revision_id)) FILTER (WHERE action_type IN ('CREATE', 'DELETE')) = 'CREATE', false) AS is_new,
  coalesce(arg_max(action_type, (date, revision_id)) FILTER (WHERE NOT new_before AND action_type IN ('UPDATE', 'DELETE')) = 'UPDATE', false) AS is_updated,
  coalesce(bool_or(NOT new_before AND action_type = 'DELETE'), false) AS is_deleted,
  count(DISTINCT revision_id) AS n_changes, max(revision_id) AS last_revision
FROM m GROUP BY 1, 2
