WITH checked AS (
    SELECT *, regexp_replace(assignment_id.text, '\.0$', '') AS assignment_key,
           CASE WHEN reward_time.text IS NOT NULL
                THEN regexp_replace(reward_value_id.text, '\.0$', '') END AS reward_key,
           arm_time.time IS NULL
               OR reward_time.text IS NOT NULL AND reward_time.time IS NULL AS unreadable
    FROM records
),
counts AS (
    SELECT file_name, count(line_no) AS n_records, count(*) FILTER (NOT shaped) AS n_misshapen,
           count(assignment_key) - count(DISTINCT assignment_key) AS n_repeated_assignments,
           count(reward_key) - count(DISTINCT reward_key) AS n_repeated_rewards,
           count(*) FILTER (shaped AND unreadable) AS n_bad_times,
           count(*) FILTER (reward_time.time <= arm_time.time) AS n_not_later
    FROM files LEFT JOIN checked USING (file_name) GROUP BY file_name
)
SELECT *, n_records > 0 AND n_misshapen + n_repeated_assignments + n_repeated_rewards
                            + n_bad_times + n_not_later = 0 AS passed
FROM counts
