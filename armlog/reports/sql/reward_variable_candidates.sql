SELECT experiment_id, variable_id, name, count(*) AS n_rows,
       count(DISTINCT learner_id) AS n_learners,
       count(*) / sum(count(*)) OVER (PARTITION BY experiment_id) AS share,
       (row_number() OVER (PARTITION BY experiment_id ORDER BY count(*) DESC, variable_id))::INT
           AS rank,
       variable_id IN (SELECT id FROM reserved) AS reserved
FROM candidates LEFT JOIN variables v ON v.id = variable_id
GROUP BY experiment_id, variable_id, name
