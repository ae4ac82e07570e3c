SELECT run_name, model_name,
       sum(if(train, support, 0))::BIGINT AS train_rows,
       sum(if(train, 0, support))::BIGINT AS test_rows,
       sum(correct) FILTER (train) / train_rows AS train_accuracy,
       sum(correct) FILTER (NOT train) / test_rows AS test_accuracy,
       avg(f1_score) FILTER (train) AS train_macro_f1,
       avg(f1_score) FILTER (NOT train) AS test_macro_f1,
       train_accuracy - test_accuracy AS overfitting_gap
FROM (SELECT *, split_name = 'train' AS train FROM ({class_scores}))
WHERE split_name IN ('train', 'test')
GROUP BY run_name, model_name
