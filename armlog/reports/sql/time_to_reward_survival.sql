WITH ends AS (
    SELECT experiment_id, max(timestamp) AS last_time FROM value_log GROUP BY ALL
),
durations AS (
    SELECT experiment_id, reward_time,
           ceil((epoch_us(coalesce(reward_time, last_time)) - epoch_us(arm_time)) / 3.6e9)::BIGINT
               AS hour
    FROM matched JOIN ends USING (experiment_id)
    WHERE learner_id IS NOT NULL AND arm_time IS NOT NULL
),
steps AS (
    SELECT experiment_id, hour,
           (sum(count(*)) OVER (PARTITION BY experiment_id ORDER BY hour DESC))::BIGINT
               AS n_at_risk,
           count(reward_time) AS n_rewarded
    FROM durations GROUP BY experiment_id, hour
)
SELECT *, product(1 - n_rewarded / n_at_risk)
              OVER (PARTITION BY experiment_id ORDER BY hour) AS survival
FROM steps WHERE n_rewarded > 0
