WITH sizes AS (
    SELECT experiment_id, count(*) AS n_assignments FROM assignments GROUP BY ALL
),
aged AS (
    SELECT f.*, (epoch_us(cutoff) - epoch_us(timestamp)) / 3.6e9 AS age
    FROM found f JOIN matched USING (assignment_id)
)
SELECT experiment_id, variable_id, n_assignments, count(*) AS n_found,
       count(*) FILTER (imputed) AS n_imputed, count(*) FILTER (value IS NULL) AS n_null,
       avg(age) AS mean_age_hrs, max(age) AS max_age_hrs
FROM aged JOIN sizes USING (experiment_id) GROUP BY ALL
