WITH marked AS (
    SELECT *, value IS DISTINCT FROM lag(value) OVER history
              OR imputed IS DISTINCT FROM lag(imputed) OVER history AS starts
    FROM context_instants
    WINDOW history AS (PARTITION BY experiment_id, learner_id, variable_id ORDER BY timestamp)
),
numbered AS (
    SELECT *, sum(starts::INT) OVER history AS run FROM marked
    WINDOW history AS (PARTITION BY experiment_id, learner_id, variable_id ORDER BY timestamp)
)
SELECT experiment_id, learner_id, variable_id, value, imputed,
       arg_min(id, timestamp) AS first_value_id, min(timestamp) AS valid_from,
       lead(min(timestamp))
           OVER (PARTITION BY experiment_id, learner_id, variable_id ORDER BY run) AS valid_to,
       count(*) AS n_rows
FROM numbered GROUP BY experiment_id, learner_id, variable_id, run, value, imputed
