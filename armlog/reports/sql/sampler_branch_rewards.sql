WITH notes AS (
    SELECT * FROM placed
    WHERE variable_id IN (SELECT id FROM variables WHERE name = 'UR_or_TSCONTEXTUAL')
    QUALIFY id = max(id) OVER (PARTITION BY experiment_id, learner_id, timestamp)
)
SELECT m.experiment_id, n.text AS branch, count(*) AS n_assignments,
       count(*) FILTER (credited AND isfinite(reward)) AS n_rewards,
       avg(reward) FILTER (credited AND isfinite(reward)) AS mean_reward
FROM matched m ASOF JOIN notes n
  ON m.experiment_id = n.experiment_id AND m.learner_id = n.learner_id AND arm_time >= n.timestamp
WHERE arm_time <= n.timestamp + INTERVAL 1 SECOND AND n.text IS NOT NULL
GROUP BY ALL
