WITH chosen AS (
    SELECT min(id) AS id FROM variables WHERE name = 'helpfulness_rating'
),
own AS (
    SELECT l.*, v.name FROM value_log l JOIN variables v ON v.id = variable_id
    WHERE experiment_id = (SELECT min(id) FROM experiments WHERE name = 'fractions_hint_style')
      AND (SELECT id FROM chosen) IS NOT NULL
),
answered AS (
    SELECT a.id AS assignment_id, a.learner_id, a.policy_id, a.text AS arm,
           a.timestamp AS arm_time, r.id AS reward_value_id, r.name, r.value, r.timestamp
    FROM (SELECT * FROM own WHERE variable_id = (SELECT id FROM arm_variable)) a
    LEFT JOIN (SELECT * FROM own WHERE variable_id = (SELECT id FROM chosen)) r
      ON r.learner_id = a.learner_id AND r.timestamp > a.timestamp
    QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY r.timestamp, r.id) = 1
),
shared AS (
    SELECT *, assignment_id = max(assignment_id) OVER (PARTITION BY reward_value_id) AS credited
    FROM answered
),
latest AS (
    SELECT assignment_id, c.name, c.id, nullif(c.value, 'NaN'::DOUBLE) AS value, c.timestamp,
           coalesce(c.text = 'Init Context', false) AS imputed
    FROM answered a JOIN own c
      ON c.learner_id = a.learner_id AND c.timestamp < coalesce(a.timestamp, arm_time)
    WHERE c.version_id IS NULL
    QUALIFY row_number() OVER (
        PARTITION BY assignment_id, c.name ORDER BY c.timestamp DESC, c.id DESC
    ) = 1
)
SELECT s.assignment_id, learner_id, p.name AS policy, arm, arm_time, reward_value_id,
       CASE WHEN credited THEN s.name END AS reward_name,
       CASE WHEN credited THEN nullif(s.value, 'NaN'::DOUBLE) END AS reward,
       CASE WHEN credited THEN s.timestamp END AS reward_time,
       a.id AS context_value_id_is_mobile, a.value AS context_value_is_mobile,
       a.timestamp AS context_time_is_mobile, a.imputed AS context_imputed_is_mobile,
       b.id AS context_value_id_motivation, b.value AS context_value_motivation,
       b.timestamp AS context_time_motivation, b.imputed AS context_imputed_motivation,
       c.id AS context_value_id_prior_score, c.value AS context_value_prior_score,
       c.timestamp AS context_time_prior_score, c.imputed AS context_imputed_prior_score
FROM shared s
LEFT JOIN policies p ON p.id = policy_id
LEFT JOIN latest a ON a.assignment_id = s.assignment_id AND a.name = 'is_mobile'
LEFT JOIN latest b ON b.assignment_id = s.assignment_id AND b.name = 'motivation'
LEFT JOIN latest c ON c.assignment_id = s.assignment_id AND c.name = 'prior_score'
