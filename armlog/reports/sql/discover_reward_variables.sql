SELECT experiment, experiment_id, variable_id AS reward_variable_id, coalesce(n_rows, 0) AS n_rows,
       coalesce(reward_name, 'dummy reward name') AS reward_name
FROM listed LEFT JOIN reward_variables USING (experiment_id)
