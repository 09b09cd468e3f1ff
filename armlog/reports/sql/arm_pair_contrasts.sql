WITH arms AS (
    SELECT experiment_id, arm, count(*) AS n, avg(reward) AS mean,
           var_samp(reward) / count(*) AS squared_error, min(reward) < max(reward) AS varies
    FROM earned GROUP BY ALL HAVING count(*) > 1
)
SELECT a.experiment_id, a.arm AS arm_a, b.arm AS arm_b, a.n AS n_a, b.n AS n_b,
       a.mean - b.mean AS difference, sqrt(a.squared_error + b.squared_error) AS std_error,
       CASE WHEN a.varies OR b.varies THEN difference / std_error END AS t
FROM arms a JOIN arms b ON a.experiment_id = b.experiment_id AND a.arm < b.arm
