WITH sizes AS (
    SELECT experiment_id, count(*) AS n_rows FROM value_log GROUP BY ALL
)
SELECT e.id AS experiment_id, name, l.experiment IS NOT NULL AS listed,
       coalesce(n_rows, 0) AS n_rows, count(assignment_id) AS n_assignments,
       count(DISTINCT learner_id) AS n_learners, count(DISTINCT arm) AS n_arms,
       count(DISTINCT policy_id) AS n_policies, min(arm_time) AS first_time,
       max(arm_time) AS last_time
FROM experiments e
LEFT JOIN listed l ON l.experiment_id = e.id
LEFT JOIN sizes s ON s.experiment_id = e.id
LEFT JOIN assignments a ON a.experiment_id = e.id
GROUP BY ALL
