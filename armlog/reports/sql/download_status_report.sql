WITH sizes AS (
    SELECT experiment_id, count(*) AS n_rows, count(DISTINCT reward_value_id) AS n_rewards
    FROM matched GROUP BY ALL
),
widths AS (
    SELECT experiment_id, count(DISTINCT name) AS n_names, count(*) - count(name) AS n_dropped
    FROM found GROUP BY ALL
)
SELECT experiment, status, coalesce(n_rows, 0) AS n_rows, coalesce(n_rewards, 0) AS n_rewards,
       coalesce(n_names, 0) AS n_context_names, coalesce(n_dropped, 0) AS n_dropped
FROM downloads d
LEFT JOIN sizes s ON s.experiment_id = d.experiment_id AND status = 'ok'
LEFT JOIN widths w ON w.experiment_id = s.experiment_id
