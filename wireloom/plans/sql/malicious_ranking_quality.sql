WITH ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
           avg(attack::INT) OVER (PARTITION BY run_name, model_name ORDER BY p DESC) AS hit_rate
    FROM ({test_probabilities})
    WHERE attack IS NOT NULL
    WINDOW rising AS (PARTITION BY run_name, model_name ORDER BY p)
)
SELECT run_name, model_name, count(*) FILTER (attack) AS positives,
       count(*) FILTER (NOT attack) AS negatives,
       (sum(mid_rank) FILTER (attack) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS roc_auc,
       avg(hit_rate) FILTER (attack) AS average_precision
FROM ranked
GROUP BY run_name, model_name
