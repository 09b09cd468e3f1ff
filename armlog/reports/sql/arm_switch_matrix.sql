WITH steps AS (
    SELECT experiment_id, learner_id, lag(arm) OVER visits AS from_arm, arm AS to_arm,
           (epoch_us(arm_time) - epoch_us(lag(arm_time) OVER visits)) / 3.6e9 AS gap
    FROM assignments WHERE learner_id IS NOT NULL AND arm_time IS NOT NULL AND arm IS NOT NULL
    WINDOW visits AS (PARTITION BY experiment_id, learner_id ORDER BY arm_time, assignment_id)
)
SELECT experiment_id, from_arm, to_arm, count(*) AS n_steps,
       count(DISTINCT learner_id) AS n_learners,
       count(*) / sum(count(*)) OVER (PARTITION BY experiment_id, from_arm) AS share,
       avg(gap) AS mean_gap_hrs
FROM steps WHERE from_arm IS NOT NULL GROUP BY experiment_id, from_arm, to_arm
