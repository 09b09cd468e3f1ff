WITH counts AS (
    SELECT experiment_id, policy_id,
           list_max([start FOR start IN [0, 60, 600, 3600, 21600, 86400, 604800]
                     IF arm_time + to_seconds(start) <= reward_time]) AS from_seconds,
           count(*) AS n
    FROM matched WHERE credited GROUP BY ALL
)
SELECT *, sum(n) OVER (PARTITION BY experiment_id, policy_id ORDER BY from_seconds)
          / sum(n) OVER (PARTITION BY experiment_id, policy_id) AS cumulative_share
FROM counts
