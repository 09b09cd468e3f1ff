WITH weights AS (
    SELECT assignment_id,
           count(*) OVER (PARTITION BY experiment_id, policy_id, arm_time::DATE)
           / count(*) OVER (PARTITION BY experiment_id, policy_id, arm_time::DATE, arm) AS weight
    FROM assignments WHERE arm IS NOT NULL AND arm_time IS NOT NULL
)
SELECT experiment_id, arm, count(*) AS n, avg(reward) AS plain_mean,
       sum(weight * reward) / sum(weight) AS weighted_mean,
       sum(weight) ^ 2 / sum(weight ^ 2) AS effective_n
FROM earned JOIN weights USING (assignment_id) GROUP BY ALL
