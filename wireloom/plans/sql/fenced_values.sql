-- The reduced feature values, marked as outside or inside their feature's fences where it has any.
WITH cells AS ({reduced_feature_values})
SELECT *, x < q1 - 1.5 * iqr OR x > q3 + 1.5 * iqr AS outside
FROM cells
LEFT JOIN (
    SELECT feature, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3, q3 - q1 AS iqr
    FROM cells
    GROUP BY feature
    HAVING count(DISTINCT x) > 2
) USING (feature)
