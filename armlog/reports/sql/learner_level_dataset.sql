WITH firsts AS (
    SELECT experiment_id, learner_id, assignment_id, policy_id, arm, arm_time,
           count(*) OVER learner AS n_assignments,
           count(DISTINCT [arm]) OVER learner > 1 AS switched
    FROM assignments WHERE learner_id IS NOT NULL AND arm_time IS NOT NULL
    WINDOW learner AS (PARTITION BY experiment_id, learner_id)
    QUALIFY row_number() OVER (learner ORDER BY arm_time, assignment_id) = 1
),
baselines AS (
    SELECT assignment_id,
           list({'variable_id': variable_id, 'value': value, 'imputed': imputed}
                ORDER BY variable_id) AS baseline
    FROM found_before GROUP BY ALL
),
outcomes AS (
    SELECT assignment_id, count(*) AS n, avg(value) AS mean_reward
    FROM firsts JOIN rewards USING (experiment_id, learner_id)
    WHERE timestamp > arm_time AND isfinite(value) GROUP BY ALL
)
SELECT firsts.*, coalesce(baseline, []) AS baseline, coalesce(n, 0) AS n_rewards, mean_reward
FROM firsts LEFT JOIN baselines USING (assignment_id) LEFT JOIN outcomes USING (assignment_id)
