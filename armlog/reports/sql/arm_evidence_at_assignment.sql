WITH evidence AS (
    SELECT DISTINCT ON (experiment_id, arm, reward_time) experiment_id, arm, reward_time,
           count(*) OVER so_far AS n, avg(reward) OVER so_far AS mean
    FROM earned WINDOW so_far AS (PARTITION BY experiment_id, arm ORDER BY reward_time)
)
SELECT assignment_id, a.experiment_id, a.arm, coalesce(n, 0) AS n_prior, mean AS prior_mean
FROM assignments a ASOF LEFT JOIN evidence e
  ON a.experiment_id = e.experiment_id AND a.arm = e.arm AND a.arm_time > e.reward_time
WHERE a.arm IS NOT NULL AND arm_time IS NOT NULL
