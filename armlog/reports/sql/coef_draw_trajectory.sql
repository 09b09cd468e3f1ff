WITH draws AS (
    SELECT experiment_id, date_trunc('week', timestamp)::DATE AS week,
           regexp_extract_all(text, '[-\d.]+') AS numbers
    FROM placed
    WHERE variable_id IN (SELECT id FROM variables WHERE name = 'coef_draw')
      AND timestamp IS NOT NULL
      AND regexp_full_match(text, '\[ *-?\d+(\.\d+)?([, ]+-?\d+(\.\d+)?)* *\]')
),
coefficients AS (
    SELECT experiment_id, week, generate_subscripts(numbers, 1)::INT AS position,
           unnest(numbers)::DOUBLE AS number
    FROM draws
)
SELECT experiment_id, week, position, count(*) AS n, avg(number) AS mean,
       stddev_samp(number) AS sd, avg((number > 0)::INT) AS share_positive
FROM coefficients GROUP BY ALL
