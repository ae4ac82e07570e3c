SELECT run_name, model_name,
       coalesce(max(f1_score) FILTER (class_name = 'malicious'), 0) AS malicious_f1,
       coalesce(max(recall_score) FILTER (class_name = 'malicious'), 0) AS malicious_recall,
       sum(correct) / sum(support) AS accuracy,
       row_number() OVER (PARTITION BY run_name ORDER BY malicious_f1 DESC, model_name DESC) = 1
           AS chosen
FROM ({class_scores})
WHERE split_name = 'test' AND model_name IN ('aggressive', 'balanced')
GROUP BY run_name, model_name
