WITH means AS (
    SELECT experiment_id, date_trunc('week', arm_time)::DATE AS week, p.name AS policy,
           count(*) AS n, avg(reward) AS mean_reward
    FROM earned JOIN policies p ON p.id = policy_id GROUP BY ALL
)
SELECT m.*, coalesce(u.n, 0) AS n_uniform, u.mean_reward AS mean_uniform,
       m.mean_reward - u.mean_reward AS lift
FROM means m LEFT JOIN means u
  ON u.experiment_id = m.experiment_id AND u.week = m.week AND u.policy = 'uniform_random'
WHERE m.policy <> 'uniform_random'
