WITH wanted AS (
    SELECT DISTINCT line || '.csv' AS file_name, true AS is_listed FROM experiment_list
),
held AS (
    SELECT file_name, max(line) = '' AS is_blank FROM dataset_lines GROUP BY ALL
),
latencies AS (
    SELECT file_name, (epoch_us(reward_time.time) - epoch_us(arm_time.time)) / 3.6e9 AS hours
    FROM records SEMI JOIN wanted USING (file_name) WHERE sound
)
SELECT file_name,
       CASE WHEN is_listed IS NULL THEN 'unlisted' WHEN is_blank IS NULL THEN 'absent'
            WHEN is_blank THEN 'blank' WHEN count(hours) = 0 THEN 'no_rewards'
            ELSE 'ok' END AS status,
       count(hours) AS n, max(hours) AS max_diff_hrs, avg(hours) AS mean_diff_hrs,
       quantile_cont(hours, 0.25) AS q25_diff_hrs, quantile_cont(hours, 0.75) AS q75_diff_hrs
FROM (FROM wanted FULL JOIN held USING (file_name)) LEFT JOIN latencies USING (file_name)
GROUP BY file_name, is_listed, is_blank
