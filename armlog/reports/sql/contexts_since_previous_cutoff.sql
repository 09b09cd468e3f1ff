WITH cutoffs AS (
    SELECT *, lag(cutoff, 1, '-infinity'::TIMESTAMP)
                  OVER (PARTITION BY experiment_id, learner_id ORDER BY cutoff) AS previous
    FROM (SELECT DISTINCT experiment_id, learner_id, cutoff FROM matched WHERE cutoff IS NOT NULL)
),
fresh AS (
    SELECT c.experiment_id, c.learner_id, cutoff, variable_id, count(*) AS n_fresh,
           max({'time': timestamp, 'id': id, 'value': value}) AS latest
    FROM contexts c ASOF JOIN cutoffs t
      ON c.experiment_id = t.experiment_id AND c.learner_id = t.learner_id AND timestamp < cutoff
    WHERE timestamp > previous GROUP BY ALL
)
SELECT assignment_id, experiment_id, variable_id, n_fresh, latest.id AS context_value_id,
       latest.value AS context_value, latest.time AS context_time
FROM matched JOIN fresh USING (experiment_id, learner_id, cutoff)
