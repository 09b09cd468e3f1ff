SELECT experiment_id, variable_id, count(*) AS n_rows, count(*) FILTER (imputed) AS n_imputed,
       count(x) AS n_measured, avg(x) AS mean, stddev_samp(x) AS sd, min(x) AS min, max(x) AS max,
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q75
FROM (SELECT *, CASE WHEN NOT imputed AND isfinite(value) THEN value END AS x FROM contexts)
GROUP BY ALL
