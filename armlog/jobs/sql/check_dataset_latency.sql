WITH latencies AS (
    SELECT file_name, (epoch_us(reward_time.time) - epoch_us(arm_time.time)) / 3.6e9 AS hours
    FROM records
)
SELECT file_name, regexp_replace(file_name, '\.csv$', '') AS experiment, count(hours) AS n,
       max(hours) AS max_diff_hrs, avg(hours) AS mean_diff_hrs,
       quantile_cont(hours, 0.25) AS q25_diff_hrs, quantile_cont(hours, 0.75) AS q75_diff_hrs
FROM files LEFT JOIN latencies USING (file_name) GROUP BY ALL
