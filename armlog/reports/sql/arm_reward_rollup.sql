SELECT ['arm', 'policy', 'experiment'][1 + grouping(arm) + grouping(policy_id)] AS level,
       experiment_id, policy_id, arm, count(*) AS n_assignments, count(outcome) AS n_rewards,
       count(outcome) / count(*) AS response_rate, avg(outcome) AS mean_reward,
       stddev_samp(outcome) AS sd_reward
FROM (SELECT *, CASE WHEN credited AND isfinite(reward) THEN reward END AS outcome FROM matched)
GROUP BY experiment_id, ROLLUP (policy_id, arm)
