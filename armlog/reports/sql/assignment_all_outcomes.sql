WITH outcome_variables AS (
    SELECT DISTINCT experiment_id, variable_id FROM candidates
),
outcomes AS (
    SELECT * FROM placed SEMI JOIN outcome_variables USING (experiment_id, variable_id)
    QUALIFY id = min(id) OVER (PARTITION BY experiment_id, learner_id, variable_id, timestamp)
)
SELECT assignment_id, a.experiment_id, a.variable_id, id AS outcome_value_id,
       value AS outcome_value, timestamp AS outcome_time,
       assignment_id = max(assignment_id) OVER (PARTITION BY id) AS credited
FROM (SELECT * FROM assignments JOIN outcome_variables USING (experiment_id)) a
ASOF JOIN outcomes o
  ON a.experiment_id = o.experiment_id AND a.learner_id = o.learner_id
 AND a.variable_id = o.variable_id AND arm_time < timestamp
