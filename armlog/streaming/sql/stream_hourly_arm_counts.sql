SELECT experiment_id, date_trunc('hour', arm_time) AS hour_start, arm, count(*) AS n_assignments,
       count(DISTINCT learner_id) AS n_learners
FROM assignments WHERE arm_time IS NOT NULL GROUP BY ALL
