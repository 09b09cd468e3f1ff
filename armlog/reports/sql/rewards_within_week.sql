SELECT assignment_id, a.experiment_id, count(id) AS n_rewards,
       avg(value) FILTER (isfinite(value)) AS mean_reward,
       max(value) FILTER (isfinite(value)) AS max_reward, max(timestamp) AS last_reward_time
FROM assignments a LEFT JOIN rewards r
  ON r.experiment_id = a.experiment_id AND r.learner_id = a.learner_id
 AND timestamp > arm_time AND timestamp <= arm_time + INTERVAL 168 HOUR
GROUP BY ALL
