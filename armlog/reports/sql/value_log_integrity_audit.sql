SELECT experiment_id, coalesce(experiment_id IN (SELECT id FROM experiments), false) AS known,
       count(*) AS n_rows,
       count(*) FILTER (learner_id IS NULL) AS n_no_learner,
       count(*) FILTER (timestamp IS NULL) AS n_no_time,
       count(*) FILTER (variable_id IS NULL) AS n_no_variable,
       count(variable_id) - count(v.id) AS n_unknown_variable,
       count(policy_id) - count(p.id) AS n_unknown_policy,
       count(*) FILTER ((version_id IS NULL) <> (policy_id IS NULL)) AS n_half_tagged,
       count(a.id) FILTER (coalesce(text, '') = '') AS n_no_arm
FROM value_log
LEFT JOIN variables v ON v.id = variable_id
LEFT JOIN arm_variable a ON a.id = variable_id
LEFT JOIN policies p ON p.id = policy_id
GROUP BY experiment_id
