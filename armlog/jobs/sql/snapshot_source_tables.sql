SELECT experiment_id, date_trunc('month', timestamp)::DATE AS month, name AS experiment,
       count(*) AS n_rows, count(DISTINCT learner_id) AS n_learners, min(l.id) AS min_id,
       max(l.id) AS max_id
FROM value_log l LEFT JOIN experiments e ON e.id = experiment_id GROUP BY ALL
