WITH shares AS (
    SELECT reward_value_id AS id, count(*) AS n, max(assignment_id) AS credited_assignment_id,
           first(assignment_id ORDER BY arm_time DESC, assignment_id DESC) AS latest_assignment_id
    FROM matched GROUP BY ALL
),
starts AS (
    SELECT experiment_id, learner_id, min(arm_time) AS first_time FROM assignments GROUP BY ALL
)
SELECT id AS reward_value_id, experiment_id, learner_id, coalesce(n, 0) AS n_assignments,
       credited_assignment_id, latest_assignment_id,
       CASE WHEN n > 0 THEN 'credited'
            WHEN learner_id IS NULL OR timestamp IS NULL THEN 'unmatchable'
            WHEN first_time < timestamp THEN 'surplus'
            ELSE 'orphan' END AS status
FROM rewards LEFT JOIN shares USING (id) LEFT JOIN starts USING (experiment_id, learner_id)
