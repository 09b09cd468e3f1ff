WITH known AS (
    SELECT f.experiment_id, variable_id, arm, value
    FROM found_before f JOIN assignments USING (assignment_id)
    WHERE isfinite(value) AND arm IS NOT NULL
),
compared AS (
    SELECT experiment_id, variable_id, a.arm, count(*) FILTER (k.arm = a.arm) AS n,
           avg(value) FILTER (k.arm = a.arm) AS mean,
           avg(value) FILTER (k.arm <> a.arm) AS other_mean,
           CASE WHEN min(value) < max(value) THEN stddev_samp(value) END AS sd
    FROM (SELECT DISTINCT experiment_id, variable_id, arm FROM known) a
    JOIN known k USING (experiment_id, variable_id)
    GROUP BY experiment_id, variable_id, a.arm
)
SELECT * EXCLUDE (sd), (mean - other_mean) / sd AS std_difference FROM compared
