SELECT assignment_id, experiment_id, reward_value_id, hours AS diff_hrs FROM matched WHERE credited
