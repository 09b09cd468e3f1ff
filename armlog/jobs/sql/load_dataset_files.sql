WITH unreadable AS (
    SELECT DISTINCT file_name, line_no, true AS broken FROM cells
    WHERE name IN ('assignment_id', 'learner_id', 'reward_value_id') AND whole IS NULL
       OR name = 'reward' AND number IS NULL
       OR name IN ('arm_time', 'reward_time') AND time IS NULL
),
statuses AS (
    SELECT file_name, line_no,
           CASE WHEN NOT shaped THEN 'bad_shape'
                WHEN broken OR assignment_id.whole IS NULL THEN 'bad_value'
                ELSE 'ok' END AS status
    FROM records LEFT JOIN unreadable USING (file_name, line_no)
)
SELECT s.*, r.assignment_id.whole AS assignment_id, r.learner_id.whole AS learner_id,
       r.policy.text AS policy, r.arm.text AS arm, r.arm_time.time AS arm_time,
       r.reward_value_id.whole AS reward_value_id, r.reward_name.text AS reward_name,
       r.reward.number AS reward, r.reward_time.time AS reward_time
FROM statuses s
LEFT JOIN records r ON r.file_name = s.file_name AND r.line_no = s.line_no AND status = 'ok'
