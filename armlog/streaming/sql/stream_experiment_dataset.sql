WITH gathered AS (
    SELECT assignment_id,
           list({'variable_id': variable_id, 'value_id': id, 'value': value} ORDER BY variable_id)
               AS contexts
    FROM found GROUP BY assignment_id
)
SELECT assignment_id, experiment_id, learner_id, arm, arm_time, reward_value_id,
       CASE WHEN credited THEN reward END AS reward,
       CASE WHEN credited THEN reward_time END AS reward_time,
       coalesce(g.contexts, []) AS contexts
FROM matched LEFT JOIN gathered g USING (assignment_id)
