WITH used AS (
    SELECT * FROM earned WHERE arm IS NOT NULL
),
in_use AS (
    SELECT DISTINCT experiment_id, variable_id FROM found SEMI JOIN used USING (assignment_id)
),
cells AS (
    SELECT u.experiment_id, v.variable_id, arm, reward,
           CASE WHEN isfinite(f.value) AND NOT f.imputed THEN f.value END AS known
    FROM used u JOIN in_use v USING (experiment_id)
    LEFT JOIN found f ON f.assignment_id = u.assignment_id AND f.variable_id = v.variable_id
),
medians AS (
    SELECT experiment_id, variable_id, list(known ORDER BY known)[(count(*) + 1) // 2] AS middle
    FROM cells WHERE known IS NOT NULL GROUP BY experiment_id, variable_id
)
SELECT experiment_id, variable_id,
       CASE WHEN known IS NULL THEN 'unknown' WHEN known <= middle THEN 'low' ELSE 'high' END
           AS level,
       arm, count(*) AS n, avg(reward) AS mean_reward
FROM cells LEFT JOIN medians USING (experiment_id, variable_id) GROUP BY ALL
