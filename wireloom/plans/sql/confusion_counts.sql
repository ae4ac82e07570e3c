SELECT run_name, model_name, split_name, label, predicted_class, count(*) AS predictions,
       predictions / sum(predictions) OVER (PARTITION BY run_name, model_name, split_name, label)
           AS label_share
FROM prediction_log
WHERE label IS NOT NULL AND predicted_class IS NOT NULL
GROUP BY run_name, model_name, split_name, label, predicted_class
