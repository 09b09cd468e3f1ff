SELECT l.id, e.name AS experiment, v.name AS variable, p.name AS policy,
       CASE WHEN l.id NOT IN (SELECT id FROM placed) THEN 'other'
            WHEN l.id IN (SELECT assignment_id FROM assignments) THEN 'assignment'
            WHEN l.id IN (SELECT id FROM rewards) THEN 'reward'
            WHEN variable_id IN (SELECT id FROM reserved) THEN 'reserved'
            WHEN version_id IS NULL THEN 'context'
            ELSE 'other' END AS kind,
       l.id IN (SELECT id FROM contexts WHERE imputed) AS imputed
FROM value_log l
LEFT JOIN experiments e ON e.id = experiment_id
LEFT JOIN variables v ON v.id = variable_id
LEFT JOIN policies p ON p.id = policy_id
