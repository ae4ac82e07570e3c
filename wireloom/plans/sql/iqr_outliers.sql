SELECT feature, count(*) FILTER (outside) AS outlier_count,
       100 * outlier_count / count(x) AS outlier_percentage, q1, q3, iqr,
       outlier_percentage > 10 AS high_outliers,
       (row_number() OVER (ORDER BY outlier_percentage DESC, feature))::INT AS outlier_rank
FROM ({fenced_values})
WHERE iqr IS NOT NULL
GROUP BY feature, q1, q3, iqr
