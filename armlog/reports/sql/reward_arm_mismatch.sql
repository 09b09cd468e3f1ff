SELECT reward_value_id, m.experiment_id, m.assignment_id, m.version_id AS assigned_version_id,
       reward_version_id, a.assignment_id AS better_assignment_id
FROM (SELECT * FROM matched WHERE credited AND version_id <> reward_version_id) m
LEFT JOIN assignments a
  ON a.experiment_id = m.experiment_id AND a.learner_id = m.learner_id
 AND a.version_id = reward_version_id AND a.arm_time < reward_time
QUALIFY row_number() OVER (
    PARTITION BY reward_value_id ORDER BY a.arm_time DESC, a.assignment_id DESC
) = 1
