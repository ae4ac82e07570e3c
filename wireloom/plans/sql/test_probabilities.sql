SELECT run_name, model_name, malicious_probability AS p, label = 'malicious' AS attack
FROM prediction_log
WHERE split_name = 'test' AND malicious_probability BETWEEN 0 AND 1
