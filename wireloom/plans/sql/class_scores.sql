-- Precision, recall and F1 of every class that occurs in a run, model and split.
WITH used AS (
    SELECT * FROM prediction_log WHERE label IS NOT NULL AND predicted_class IS NOT NULL
)
SELECT run_name, model_name, split_name, class_name,
       count(*) FILTER (label = class_name AND predicted_class = class_name) AS correct,
       count(*) FILTER (label = class_name) AS support,
       correct / greatest(count(*) FILTER (predicted_class = class_name), 1) AS precision_score,
       correct / greatest(support, 1) AS recall_score,
       2 * correct / (support + count(*) FILTER (predicted_class = class_name)) AS f1_score
FROM used
JOIN (
    SELECT DISTINCT run_name, model_name, split_name, unnest([label, predicted_class]) AS class_name
    FROM used
) USING (run_name, model_name, split_name)
GROUP BY run_name, model_name, split_name, class_name
