WITH wanted AS (
    SELECT file_name, substr(name, 14) AS context_name,
           unnest(['value_id', 'value', 'time', 'imputed']) AS part
    FROM header WHERE starts_with(name, 'context_time_')
)
SELECT c.file_name, line_no, context_name,
       any_value(whole) FILTER (part = 'value_id') AS context_value_id,
       any_value(number) FILTER (part = 'value') AS context_value,
       any_value(time) FILTER (part = 'time') AS context_time,
       any_value(text = 'True') FILTER (part = 'imputed' AND text IN ('True', 'False'))
           AS context_imputed
FROM cells c JOIN wanted w
  ON w.file_name = c.file_name AND c.name = 'context_' || part || '_' || context_name
GROUP BY ALL HAVING bool_or(part = 'value_id')
