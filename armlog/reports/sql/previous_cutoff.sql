WITH cutoffs AS (
    SELECT *, lag(cutoff) OVER (PARTITION BY experiment_id, learner_id ORDER BY cutoff) AS previous
    FROM (SELECT DISTINCT experiment_id, learner_id, cutoff FROM matched WHERE cutoff IS NOT NULL)
)
SELECT assignment_id, experiment_id, learner_id, cutoff, previous AS previous_cutoff
FROM matched LEFT JOIN cutoffs USING (experiment_id, learner_id, cutoff)
