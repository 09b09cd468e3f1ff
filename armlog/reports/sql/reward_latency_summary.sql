SELECT experiment_id, count(*) AS n, max(hours) AS max_diff_hrs, avg(hours) AS mean_diff_hrs,
       quantile_cont(hours, 0.25) AS q25_diff_hrs, quantile_cont(hours, 0.75) AS q75_diff_hrs
FROM matched WHERE credited GROUP BY ALL
