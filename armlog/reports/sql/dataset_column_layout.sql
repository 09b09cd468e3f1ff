WITH names AS (
    SELECT experiment, name, row_number() OVER (PARTITION BY experiment ORDER BY name) AS place
    FROM downloads JOIN found USING (experiment_id)
    WHERE reward_name IS NOT NULL AND name IS NOT NULL GROUP BY experiment, name
)
SELECT experiment, unnest(range(1, 10))::INT AS position,
       unnest(['assignment_id', 'learner_id', 'policy', 'arm', 'arm_time', 'reward_value_id',
               'reward_name', 'reward', 'reward_time']) AS column_name,
       NULL::VARCHAR AS context_name
FROM downloads WHERE reward_name IS NOT NULL
UNION ALL
SELECT experiment, (6 + 4 * place + unnest(range(4)))::INT,
       unnest(['context_value_id_', 'context_value_', 'context_time_', 'context_imputed_']) || name,
       name
FROM names
