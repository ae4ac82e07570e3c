SELECT run_name, model_name, flow_id, malicious_probability,
       row_number() OVER (
           PARTITION BY run_name, model_name ORDER BY malicious_probability DESC, flow_id
       ) AS queue_position
FROM (
    SELECT *
    FROM prediction_log
    WHERE split_name = 'live'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY run_name, model_name, flow_id ORDER BY scored_at DESC, prediction_id DESC
    )
)
WHERE malicious_probability >= 0.30 AND malicious_probability < 0.75
  AND flow_id NOT IN (SELECT flow_id FROM analyst_reviews WHERE verdict IS NOT NULL)
