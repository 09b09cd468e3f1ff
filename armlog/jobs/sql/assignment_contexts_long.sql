SELECT assignment_id, m.experiment_id, m.learner_id, p.name AS policy_name, arm, arm_time,
       reward_value_id, CASE WHEN reward_value_id IS NOT NULL THEN reward_name END AS reward_name,
       reward AS reward_value, reward_time, f.variable_id AS context_variable_id,
       f.id AS context_value_id, f.name AS context_name, f.value AS context_value,
       f.timestamp AS context_time, coalesce(imputed, false) AS context_imputed
FROM matched m
LEFT JOIN reward_variables USING (experiment_id)
LEFT JOIN found f USING (assignment_id)
LEFT JOIN policies p ON p.id = m.policy_id
