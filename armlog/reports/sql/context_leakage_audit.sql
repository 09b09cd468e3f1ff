WITH compared AS (
    SELECT f.experiment_id, f.variable_id, f.timestamp >= arm_time AS late, b.id IS NULL AS is_new,
           b.id IS NOT NULL AND b.value IS DISTINCT FROM f.value AS changed
    FROM found f JOIN assignments USING (assignment_id)
    LEFT JOIN found_before b USING (assignment_id, variable_id)
)
SELECT experiment_id, variable_id, count(*) AS n_found, count(*) FILTER (late) AS n_after,
       count(*) FILTER (late AND is_new) AS n_new, count(*) FILTER (late AND changed) AS n_changed
FROM compared GROUP BY ALL
