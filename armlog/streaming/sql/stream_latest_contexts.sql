SELECT experiment_id, learner_id, variable_id, id AS context_value_id, value AS context_value,
       timestamp AS context_time, imputed AS context_imputed
FROM context_instants
QUALIFY timestamp = max(timestamp) OVER (PARTITION BY experiment_id, learner_id, variable_id)
