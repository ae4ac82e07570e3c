SELECT run_name, model_name, class_name, f1_score, support, mistaken_for
FROM ({class_scores})
LEFT JOIN (
    SELECT run_name, model_name, split_name, label AS class_name,
           first(predicted_class ORDER BY predictions DESC, predicted_class) AS mistaken_for
    FROM ({confusion_counts})
    WHERE label != predicted_class
    GROUP BY ALL
) USING (run_name, model_name, split_name, class_name)
WHERE split_name = 'test' AND f1_score < 0.85
