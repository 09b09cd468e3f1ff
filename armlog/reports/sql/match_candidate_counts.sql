SELECT assignment_id, experiment_id,
       (SELECT count(*) FROM rewards r
        WHERE r.experiment_id = m.experiment_id AND r.learner_id = m.learner_id
          AND r.timestamp > m.arm_time) AS n_later_rewards,
       (SELECT count(*) FROM contexts c
        WHERE c.experiment_id = m.experiment_id AND c.learner_id = m.learner_id
          AND c.timestamp < m.cutoff) AS n_earlier_contexts
FROM matched m
