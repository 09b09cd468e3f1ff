WITH gathered AS (
    SELECT assignment_id,
           list({'name': name, 'value_id': id, 'value': nullif(value, 'NaN'::DOUBLE),
                 'time': timestamp, 'imputed': imputed} ORDER BY name) AS contexts
    FROM found WHERE name IS NOT NULL GROUP BY assignment_id
)
SELECT experiment, assignment_id, learner_id, p.name AS policy, arm, arm_time, reward_value_id,
       CASE WHEN credited THEN reward_name END AS reward_name,
       CASE WHEN credited THEN nullif(reward, 'NaN'::DOUBLE) END AS reward,
       CASE WHEN credited THEN reward_time END AS reward_time,
       coalesce(g.contexts, []) AS contexts
FROM downloads JOIN matched USING (experiment_id)
LEFT JOIN gathered g USING (assignment_id)
LEFT JOIN policies p ON p.id = policy_id
WHERE status = 'ok'
