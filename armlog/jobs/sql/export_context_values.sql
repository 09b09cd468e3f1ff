SELECT l.id, name, value, learner_id, timestamp
FROM value_log l JOIN variables v ON v.id = variable_id
WHERE name IN (
    SELECT name FROM found JOIN downloads USING (experiment_id) WHERE reward_name IS NOT NULL
)
