WITH latest AS (
    SELECT *
    FROM prediction_log
    WHERE split_name = 'test' AND label IS NOT NULL AND predicted_class IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY run_name, model_name, flow_id ORDER BY scored_at DESC, prediction_id DESC
    )
), paired AS (
    SELECT run_name, f.label, f.predicted_class = f.label AS forest_right,
           b.predicted_class = f.label AS boosted_right,
           f.predicted_class != b.predicted_class AS differ
    FROM latest f
    JOIN latest b USING (run_name, flow_id)
    WHERE f.model_name = 'forest' AND b.model_name = 'boosted'
)
SELECT run_name, label, count(*) AS flows,
       count(*) FILTER (forest_right AND boosted_right) AS both_right,
       count(*) FILTER (forest_right AND NOT boosted_right) AS only_forest,
       count(*) FILTER (boosted_right AND NOT forest_right) AS only_boosted,
       count(*) FILTER (NOT forest_right AND NOT boosted_right) AS both_wrong,
       count(*) FILTER (differ) AS disagreements
FROM paired
GROUP BY ALL
