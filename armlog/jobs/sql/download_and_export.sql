WITH exported AS (
    SELECT name, count(*) AS n_exported FROM value_log JOIN variables v ON v.id = variable_id
    GROUP BY ALL
)
SELECT name AS context_name, n_exported,
       count(DISTINCT experiment_id) FILTER (status = 'ok') AS n_datasets,
       count(DISTINCT assignment_id) FILTER (status = 'ok') AS n_records,
       count(DISTINCT id) FILTER (status = 'ok') AS n_used
FROM found JOIN downloads USING (experiment_id) JOIN exported USING (name)
WHERE reward_name IS NOT NULL
GROUP BY ALL
