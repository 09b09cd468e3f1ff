WITH arrivals AS (
    SELECT experiment_id,
           epoch_us(max(timestamp) OVER (PARTITION BY experiment_id ORDER BY id))
           - epoch_us(timestamp) AS micros
    FROM value_log WHERE experiment_id IS NOT NULL AND timestamp IS NOT NULL
)
SELECT experiment_id, count(*) AS n_rows, count(*) FILTER (micros > 0) AS n_late,
       count(*) FILTER (micros > 3.6e9) AS n_over_hour,
       count(*) FILTER (micros > 24 * 3.6e9) AS n_over_day, max(micros) / 3.6e9 AS max_late_hrs
FROM arrivals GROUP BY ALL
