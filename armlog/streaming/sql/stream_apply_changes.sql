SELECT w.id, w.change_id, n_changes,
       CASE WHEN op = 'delete' THEN 'deleted'
            WHEN w.id IN (SELECT id FROM value_log) THEN 'updated'
            ELSE 'inserted' END AS outcome,
       l.* EXCLUDE (id, change_id)
FROM winners w LEFT JOIN changed_log l ON l.id = w.id
