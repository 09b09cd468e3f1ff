SELECT id, experiment_id, learner_id, variable_id, reward_name AS name, value, timestamp
FROM rewards JOIN reward_variables USING (experiment_id, variable_id)
