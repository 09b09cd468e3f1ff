WITH spans AS (
    SELECT experiment_id, learner_id, min(arm_time) AS opens, max(arm_time) AS closes,
           count(*) OVER (PARTITION BY experiment_id) AS reach
    FROM assignments WHERE learner_id IS NOT NULL AND arm_time IS NOT NULL
    GROUP BY experiment_id, learner_id
)
SELECT a.experiment_id AS experiment_a, b.experiment_id AS experiment_b, count(*) AS n_shared,
       count(*) FILTER (a.opens <= b.closes AND b.opens <= a.closes) AS n_concurrent,
       count(*) / (any_value(a.reach + b.reach) - count(*)) AS jaccard
FROM spans a JOIN spans b ON a.learner_id = b.learner_id AND a.experiment_id < b.experiment_id
GROUP BY a.experiment_id, b.experiment_id
