SELECT run_name, model_name, confidence_level, threshold,
       count(*) FILTER (p >= threshold) AS predictions, 100 * predictions / count(*) AS percentage
FROM (
    SELECT *, unnest(['very_high', 'high', 'medium', 'low', 'very_low']) AS confidence_level,
           unnest([0.90, 0.75, 0.50, 0.30, 0])::DOUBLE AS threshold
    FROM ({test_probabilities})
)
GROUP BY run_name, model_name, confidence_level, threshold
