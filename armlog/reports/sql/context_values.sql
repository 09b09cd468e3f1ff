SELECT id, experiment_id, learner_id, variable_id, name, value, timestamp, imputed FROM contexts
