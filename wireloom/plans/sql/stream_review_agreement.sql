SELECT prediction_id, review_id, model_name, predicted_class, reviewed_class,
       predicted_class = reviewed_class AS agrees
FROM prediction_log
JOIN ({classed_reviews}) USING (flow_id)
WHERE predicted_class IS NOT NULL
  AND reviewed_at BETWEEN scored_at AND scored_at + INTERVAL 24 HOURS
