SELECT experiment, count(hours) AS n, max(hours) AS max_diff_hrs, avg(hours) AS mean_diff_hrs,
       quantile_cont(hours, 0.25) AS q25_diff_hrs, quantile_cont(hours, 0.75) AS q75_diff_hrs
FROM downloads d
LEFT JOIN matched m ON m.experiment_id = d.experiment_id AND status = 'ok' AND credited
GROUP BY ALL
