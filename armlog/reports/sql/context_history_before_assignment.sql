SELECT assignment_id, experiment_id, variable_id, count(*) AS n_values, avg(value) AS mean_value,
       min(value) AS min_value, max(value) AS max_value, min(timestamp) AS first_time
FROM assignments JOIN contexts USING (experiment_id, learner_id)
WHERE timestamp < arm_time AND isfinite(value) AND NOT imputed
GROUP BY ALL
