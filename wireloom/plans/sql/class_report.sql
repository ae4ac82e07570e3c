WITH tested AS (SELECT * FROM ({class_scores}) WHERE split_name = 'test')
SELECT run_name, model_name, 'class' AS row_kind, class_name,
       precision_score, recall_score, f1_score, support
FROM tested
UNION ALL
SELECT run_name, model_name, 'macro', 'all', avg(COLUMNS('_score$')), sum(support)::BIGINT
FROM tested
GROUP BY run_name, model_name
UNION ALL
SELECT run_name, model_name, 'weighted', 'all', sum(COLUMNS('_score$') * support) / sum(support),
       sum(support)::BIGINT
FROM tested
GROUP BY run_name, model_name
