WITH old AS ($log_terms FROM dataset),
new AS (
    WITH value_log AS (FROM changed_log) FROM ($log_terms FROM dataset)
)
SELECT coalesce(o.assignment_id, n.assignment_id) AS assignment_id,
       CASE WHEN o.assignment_id IS NULL THEN 'added'
            WHEN n.assignment_id IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       n.* EXCLUDE (assignment_id)
FROM old o FULL JOIN new n ON o.assignment_id = n.assignment_id
WHERE o IS DISTINCT FROM n
