SELECT assignment_id, experiment_id, variable_id, id AS context_value_id, value AS context_value,
       timestamp AS context_time, imputed AS context_imputed
FROM found_before
