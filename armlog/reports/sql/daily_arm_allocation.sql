WITH counts AS (
    SELECT experiment_id, policy_id, arm_time::DATE AS day, arm, count(*) AS n
    FROM assignments WHERE arm_time IS NOT NULL AND arm IS NOT NULL GROUP BY ALL
),
filled AS (
    SELECT c.experiment_id, c.policy_id, c.day, a.arm,
           coalesce(sum(n) FILTER (c.arm = a.arm), 0)::BIGINT AS n, sum(n) AS n_all
    FROM counts c JOIN (SELECT DISTINCT experiment_id, policy_id, arm FROM counts) a
      ON a.experiment_id = c.experiment_id AND a.policy_id IS NOT DISTINCT FROM c.policy_id
    GROUP BY ALL
)
SELECT experiment_id, policy_id, day, arm, n, n / n_all AS share,
       (sum(n) OVER so_far)::BIGINT AS cumulative_n,
       sum(n) OVER so_far / sum(n_all) OVER so_far AS cumulative_share
FROM filled WINDOW so_far AS (PARTITION BY experiment_id, policy_id, arm ORDER BY day)
