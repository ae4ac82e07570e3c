SELECT run_name, model_name, threshold_pct,
       count(*) FILTER (attack AND p >= threshold_pct / 100) AS caught,
       count(*) FILTER (NOT attack AND p >= threshold_pct / 100) AS false_alarms,
       count(*) FILTER (attack AND p < threshold_pct / 100) AS missed,
       caught / greatest(caught + false_alarms, 1) AS precision_score,
       caught / greatest(caught + missed, 1) AS recall_score
FROM (SELECT *, unnest(range(101))::INT AS threshold_pct FROM ({test_probabilities}))
WHERE attack IS NOT NULL
GROUP BY run_name, model_name, threshold_pct
