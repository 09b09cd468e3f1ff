SELECT experiment_id, reward_time::DATE AS day, count(*) AS n, avg(hours) AS mean_diff_hrs,
       max(hours) AS max_diff_hrs
FROM matched WHERE credited GROUP BY ALL
