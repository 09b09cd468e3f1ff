SELECT assignment_id, experiment_id, reward_value_id, credited,
       CASE WHEN credited THEN reward END AS reward,
       CASE WHEN credited THEN reward_time END AS reward_time
FROM matched
