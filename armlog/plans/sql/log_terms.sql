-- The terms that the SQL statements of all jobs share, in DuckDB's dialect.
WITH arm_variable AS (
    SELECT min(id) AS id FROM variables WHERE name = 'version'
),
reserved AS (
    SELECT id FROM variables
    WHERE name IN ('UR_or_TSCONTEXTUAL', 'coef_draw', 'precesion_draw', 'version', '')
),
placed AS (
    SELECT * FROM value_log WHERE experiment_id IS NOT NULL AND variable_id IS NOT NULL
),
candidates AS (
    SELECT * FROM placed
    WHERE policy_id IS NOT NULL AND version_id IS NOT NULL AND variable_id <> 3
      AND variable_id IS DISTINCT FROM (SELECT id FROM arm_variable)
),
reward_variables AS (
    SELECT experiment_id, variable_id, any_value(v.name) AS reward_name, count(*) AS n_rows
    FROM candidates LEFT JOIN variables v ON v.id = variable_id
    GROUP BY experiment_id, variable_id
    QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY count(*) DESC, variable_id) = 1
),
assignments AS (
    SELECT id AS assignment_id, experiment_id, learner_id, policy_id, version_id, text AS arm,
           timestamp AS arm_time
    FROM placed WHERE variable_id = (SELECT id FROM arm_variable)
),
rewards AS (
    SELECT * FROM placed SEMI JOIN reward_variables USING (experiment_id, variable_id)
),
contexts AS (
    SELECT p.*, v.name, coalesce(text = 'Init Context', false) AS imputed
    FROM placed p
    ANTI JOIN reward_variables USING (experiment_id, variable_id)
    LEFT JOIN variables v ON v.id = p.variable_id
    WHERE version_id IS NULL AND p.variable_id NOT IN (SELECT id FROM reserved)
),
-- Of the rows of one instant, only the one that wins the tie can be matched.
reward_instants AS (
    SELECT * FROM rewards WHERE learner_id IS NOT NULL AND timestamp IS NOT NULL
    QUALIFY id = min(id) OVER (PARTITION BY experiment_id, learner_id, timestamp)
),
context_instants AS (
    SELECT * FROM contexts WHERE learner_id IS NOT NULL AND timestamp IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY experiment_id, learner_id, variable_id, timestamp)
),
context_spans AS (
    SELECT *, lead(timestamp, 1, 'infinity'::TIMESTAMP) OVER (
                  PARTITION BY experiment_id, learner_id, variable_id ORDER BY timestamp
              ) AS replaced_at
    FROM context_instants
),
matched AS (
    SELECT a.*, r.id AS reward_value_id, r.value AS reward, r.timestamp AS reward_time,
           r.version_id AS reward_version_id, coalesce(r.timestamp, a.arm_time) AS cutoff,
           (epoch_us(r.timestamp) - epoch_us(a.arm_time)) / 3.6e9 AS hours,
           r.id IS NOT NULL
               AND assignment_id = max(assignment_id) OVER (PARTITION BY r.id) AS credited
    FROM assignments a
    ASOF LEFT JOIN reward_instants r
      ON a.experiment_id = r.experiment_id AND a.learner_id = r.learner_id
     AND a.arm_time < r.timestamp
),
earned AS (
    SELECT * FROM matched WHERE credited AND isfinite(reward)
),
found AS (
    SELECT assignment_id, c.* FROM matched JOIN context_spans c USING (experiment_id, learner_id)
    WHERE timestamp < cutoff AND cutoff <= replaced_at
),
found_before AS (
    SELECT assignment_id, c.*
    FROM assignments JOIN context_spans c USING (experiment_id, learner_id)
    WHERE timestamp < arm_time AND arm_time <= replaced_at
),
dataset AS (
    SELECT assignment_id, m.experiment_id, m.learner_id, m.policy_id, arm, arm_time,
           reward_value_id, CASE WHEN credited THEN reward END AS reward,
           coalesce(list({'variable_id': variable_id, 'value': value} ORDER BY variable_id)
                        FILTER (variable_id IS NOT NULL), []) AS contexts
    FROM matched m LEFT JOIN found USING (assignment_id)
    GROUP BY ALL
),
listed AS (
    SELECT line AS experiment, min(e.id) AS experiment_id, min(line_no) AS first_line
    FROM experiment_list LEFT JOIN experiments e ON e.name = line
    GROUP BY line
),
clashing AS (
    SELECT DISTINCT experiment_id FROM found
    GROUP BY experiment_id, assignment_id, name HAVING count(*) > 1
),
downloads AS (
    SELECT listed.*, reward_name,
           CASE WHEN experiment_id IS NULL THEN 'unknown_experiment'
                WHEN reward_name IS NULL THEN 'no_reward_variable'
                WHEN experiment_id IN (SELECT * FROM clashing) THEN 'duplicate_context_name'
                ELSE 'ok' END AS status
    FROM listed LEFT JOIN reward_variables USING (experiment_id)
)
