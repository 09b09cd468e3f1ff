WITH shown AS (
    SELECT file_name, line_no,
           any_value(whole) FILTER (name = 'context_value_id_prior_score')
               AS context_value_id_prior_score,
           any_value(number) FILTER (name = 'context_value_prior_score')
               AS context_value_prior_score,
           any_value(time) FILTER (name = 'context_time_prior_score') AS context_time_prior_score,
           any_value(flag) FILTER (name = 'context_imputed_prior_score')
               AS context_imputed_prior_score,
           any_value(whole) FILTER (name = 'context_value_id_motivation')
               AS context_value_id_motivation,
           any_value(number) FILTER (name = 'context_value_motivation')
               AS context_value_motivation,
           any_value(time) FILTER (name = 'context_time_motivation') AS context_time_motivation,
           any_value(flag) FILTER (name = 'context_imputed_motivation')
               AS context_imputed_motivation
    FROM (SELECT *, CASE text WHEN 'True' THEN true WHEN 'False' THEN false END AS flag FROM cells)
    GROUP BY ALL
)
SELECT r.assignment_id.whole AS assignment_id, r.learner_id.whole AS learner_id,
       r.policy.text AS policy, r.arm.text AS arm, r.arm_time.time AS arm_time,
       r.reward_value_id.whole AS reward_value_id, r.reward_name.text AS reward_name,
       r.reward.number AS reward, r.reward_time.time AS reward_time,
       shown.* EXCLUDE (file_name, line_no)
FROM records r LEFT JOIN shown USING (file_name, line_no)
WHERE file_name = 'ratios_trial_1.csv' AND shaped AND sound
