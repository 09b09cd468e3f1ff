WITH posts AS (
    SELECT *, dense_rank() OVER (
                  ORDER BY learner_id, experiment_id, variable_id, version_id, policy_id, value,
                           text, CASE WHEN learner_id IS NULL OR timestamp IS NULL THEN id END
              ) AS content
    FROM value_log
),
marked AS (
    SELECT *, coalesce(timestamp > lag(timestamp) OVER repeats + INTERVAL 5 SECOND, true) AS starts
    FROM posts WINDOW repeats AS (PARTITION BY content ORDER BY timestamp, id)
),
numbered AS (
    SELECT *, sum(starts::INT) OVER (PARTITION BY content ORDER BY timestamp, id) AS run FROM marked
)
SELECT * EXCLUDE (content, starts, run), count(*) OVER whole_run AS n_posts,
       max(timestamp) OVER whole_run AS last_time
FROM numbered WINDOW whole_run AS (PARTITION BY content, run) QUALIFY starts
