SELECT assignment_id, experiment_id, learner_id, arm_time + INTERVAL 24 HOUR AS deadline
FROM matched
WHERE learner_id IS NOT NULL AND deadline <= (SELECT max(timestamp) FROM value_log)
  AND (reward_time IS NULL OR reward_time > deadline)
