WITH arms AS (
    SELECT experiment_id, version_id, count(*) FILTER (p.name = 'uniform_random') AS drawn
    FROM assignments LEFT JOIN policies p ON p.id = policy_id
    WHERE version_id IS NOT NULL GROUP BY ALL
)
SELECT experiment_id, sum(drawn)::BIGINT AS n, count(*) AS n_arms,
       sum((drawn - expected) ^ 2 / expected) AS chi_square,
       min(drawn) / sum(drawn) AS min_share, max(drawn) / sum(drawn) AS max_share
FROM (SELECT *, avg(drawn) OVER (PARTITION BY experiment_id) AS expected FROM arms)
WHERE expected > 0 GROUP BY experiment_id
