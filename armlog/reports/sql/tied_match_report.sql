WITH tied AS (
    SELECT id FROM (FROM rewards UNION ALL BY NAME FROM contexts)
    QUALIFY count(DISTINCT [value])
                OVER (PARTITION BY experiment_id, learner_id, variable_id, timestamp) > 1
),
flags AS (
    SELECT experiment_id, reward_value_id IN (FROM tied) AS by_reward,
           assignment_id IN (SELECT assignment_id FROM found JOIN tied USING (id)) AS by_context
    FROM matched
)
SELECT experiment_id, count(*) AS n_assignments, count(*) FILTER (by_reward) AS n_reward_tied,
       count(*) FILTER (by_context) AS n_context_tied,
       count(*) FILTER (by_reward OR by_context) AS n_tied
FROM flags GROUP BY ALL
