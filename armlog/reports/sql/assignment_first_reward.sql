SELECT assignment_id, experiment_id, learner_id, policy_id, arm, arm_time, reward_value_id, reward,
       reward_time, cutoff
FROM matched
