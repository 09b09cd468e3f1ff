-- The records of dataset files and their typed cells, in DuckDB's dialect.
WITH split_lines AS (
    SELECT file_name, line_no,
           regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))*') AS sound,
           CASE WHEN line = '' THEN []
                ELSE regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1) END AS raw
    FROM dataset_lines
),
fields AS (
    SELECT file_name, line_no, place,
           CASE WHEN field LIKE '"%'
                THEN replace(regexp_replace(field, '^"((?:[^"]|"")*)"?', '\1'), '""', '"')
                ELSE field END AS text
    FROM (SELECT *, unnest(raw) AS field, generate_subscripts(raw, 1) AS place FROM split_lines)
),
header AS (
    SELECT file_name, text AS name, min(place) AS place FROM fields WHERE line_no = 1 GROUP BY ALL
),
files AS (
    SELECT DISTINCT file_name FROM dataset_lines
),
shapes AS (
    SELECT r.file_name, r.line_no, r.sound, coalesce(len(r.raw) = len(h.raw), false) AS shaped
    FROM split_lines r LEFT JOIN split_lines h ON h.file_name = r.file_name AND h.line_no = 1
    WHERE r.line_no > 1
),
cells AS (
    SELECT file_name, line_no, name, text,
           CASE WHEN regexp_full_match(text, '[+-]?\d+(\.0)?')
                THEN try_cast(split_part(text, '.', 1) AS BIGINT) END AS whole,
           CASE WHEN regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(text AS DOUBLE) END AS number,
           CASE WHEN regexp_full_match(
                         text,
                         '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?'
                         || '([+-]([01]\d|2[0-3]):[0-5]\d)?')
                THEN try_cast(regexp_replace(text, '[+-]\d\d:\d\d$', '') AS TIMESTAMP)
                     - to_minutes(CASE text[-6] WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END
                         * coalesce(try_cast(text[-5:-4] AS INT) * 60
                                    + try_cast(text[-2:] AS INT), 0)) END AS time
    FROM fields JOIN header USING (file_name, place) JOIN shapes USING (file_name, line_no)
    WHERE shaped AND text <> ''
),
records AS (
    SELECT file_name, line_no, shaped, sound,
           any_value(c) FILTER (name = 'assignment_id') AS assignment_id,
           any_value(c) FILTER (name = 'learner_id') AS learner_id,
           any_value(c) FILTER (name = 'policy') AS policy,
           any_value(c) FILTER (name = 'arm') AS arm,
           any_value(c) FILTER (name = 'arm_time') AS arm_time,
           any_value(c) FILTER (name = 'reward_value_id') AS reward_value_id,
           any_value(c) FILTER (name = 'reward_name') AS reward_name,
           any_value(c) FILTER (name = 'reward') AS reward,
           any_value(c) FILTER (name = 'reward_time') AS reward_time
    FROM shapes LEFT JOIN cells c USING (file_name, line_no)
    GROUP BY file_name, line_no, shaped, sound
)
