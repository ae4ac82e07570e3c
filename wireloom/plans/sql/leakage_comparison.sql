WITH metrics AS ({model_metrics})
SELECT m.run_name, m.model_name, m.test_accuracy, m.test_macro_f1, m.overfitting_gap,
       b.test_accuracy AS baseline_accuracy, b.test_macro_f1 AS baseline_macro_f1,
       b.overfitting_gap AS baseline_gap, b.test_accuracy - m.test_accuracy AS accuracy_drop,
       CASE WHEN bool_or(m.test_accuracy < 0.90) OVER run THEN 'dropped'
            WHEN bool_or(m.test_accuracy > 0.95) OVER run THEN 'still_high'
            WHEN count(m.test_accuracy) OVER run > 0 THEN 'middle' END AS verdict
FROM metrics m
LEFT JOIN metrics b ON b.run_name = m.run_name AND b.model_name = m.model_name || '_baseline'
WHERE m.model_name IN ('forest', 'boosted')
WINDOW run AS (PARTITION BY m.run_name)
