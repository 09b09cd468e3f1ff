WITH frozen_log AS (
    SELECT * FROM value_log WHERE timestamp < TIMESTAMP '2024-05-01 00:00:00'
),
frozen AS (
    WITH value_log AS (FROM frozen_log) FROM ($log_terms FROM matched)
)
SELECT assignment_id, f.experiment_id, f.learner_id, f.arm, f.arm_time, f.reward_value_id,
       f.credited, CASE WHEN f.credited THEN f.reward END AS reward,
       f.reward_value_id IS DISTINCT FROM m.reward_value_id OR f.credited <> m.credited AS revised
FROM frozen f JOIN matched m USING (assignment_id)
