WITH both_folders AS (
    SELECT 'old' || file_name AS file_name, line_no, line FROM dataset_lines
    UNION ALL
    SELECT 'new' || file_name, line_no, line FROM redownload_lines
),
contents AS (
    WITH dataset_lines AS (FROM both_folders)
    FROM (
        $record_terms
        SELECT file_name[:3] AS folder, file_name[4:] AS file, line_no, name,
               regexp_replace(assignment_id.text, '\.0$', '') AS id,
               CASE WHEN name IN ('assignment_id', 'learner_id', 'reward_value_id', 'reward')
                         OR starts_with(name, 'context_value_')
                    THEN regexp_replace(text, '\.0$', '')
                    WHEN name IN ('arm_time', 'reward_time') OR starts_with(name, 'context_time_')
                    THEN coalesce('at ' || epoch_us(time), 'text ' || text)
                    ELSE text END AS content
        FROM records JOIN cells USING (file_name, line_no)
        WHERE sound AND assignment_id.text IS NOT NULL AND name <> ''
    )
),
compared AS (
    SELECT file, id, name, max(content) FILTER (folder = 'old') AS before,
           max(content) FILTER (folder = 'new') AS after
    FROM (FROM contents QUALIFY line_no = min(line_no) OVER (PARTITION BY folder, file, id))
    GROUP BY ALL
),
changes AS (
    SELECT file, id, list(name ORDER BY name) AS names FROM compared
    WHERE coalesce(before, '') <> coalesce(after, '') GROUP BY ALL
),
counts AS (
    SELECT file, id, count(DISTINCT line_no) FILTER (folder = 'old') AS n_old,
           count(DISTINCT line_no) FILTER (folder = 'new') AS n_new
    FROM contents GROUP BY ALL
)
SELECT file AS file_name, id AS assignment_id, n_old, n_new,
       CASE WHEN n_old = 0 THEN 'added' WHEN n_new = 0 THEN 'removed'
            WHEN names IS NULL THEN 'same' ELSE 'changed' END AS status,
       if(status = 'changed', names, []) AS changed_fields
FROM counts LEFT JOIN changes USING (file, id)
