SELECT DISTINCT experiment, name AS context_name
FROM downloads JOIN found USING (experiment_id)
WHERE reward_name IS NOT NULL AND name IS NOT NULL
