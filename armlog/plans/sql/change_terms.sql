-- What the change feed does to the log, in DuckDB's dialect.
WITH valid_changes AS (
    SELECT DISTINCT * FROM value_changes
    WHERE id IS NOT NULL AND op IN ('insert', 'update', 'delete')
),
winners AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS n_changes FROM valid_changes
    QUALIFY change_id = max(change_id) OVER (PARTITION BY id)
),
changed_log AS (
    SELECT *, NULL::BIGINT AS change_id FROM value_log ANTI JOIN winners USING (id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (op, n_changes) FROM winners WHERE op <> 'delete'
)
