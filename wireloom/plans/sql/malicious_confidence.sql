SELECT run_name, model_name, count(*) AS malicious_rows, avg(p) AS mean_probability,
       median(p) AS median_probability, count(*) FILTER (p > 0.90) AS above_90,
       count(*) FILTER (p > 0.75) AS above_75
FROM ({test_probabilities})
WHERE attack
GROUP BY ALL
