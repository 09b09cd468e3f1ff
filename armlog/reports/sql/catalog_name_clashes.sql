WITH entries AS (
    SELECT 'variables' AS catalog, id, name,
           (SELECT count(*) FROM value_log WHERE variable_id = c.id) AS n_log_rows
    FROM variables c
    UNION ALL
    SELECT 'experiments', id, name, (SELECT count(*) FROM value_log WHERE experiment_id = c.id)
    FROM experiments c
    UNION ALL
    SELECT 'policies', id, name, (SELECT count(*) FROM value_log WHERE policy_id = c.id)
    FROM policies c
)
SELECT *, id = min(id) OVER (PARTITION BY catalog, name) AS found_by_name
FROM entries WHERE name IS NOT NULL
QUALIFY count(*) OVER (
    PARTITION BY catalog,
                 translate(trim(name, ' '),
                           'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
) > 1
