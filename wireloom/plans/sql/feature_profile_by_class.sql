SELECT label, feature, count(x) AS value_count, count(*) - count(x) AS null_count,
       avg(x) AS mean, quantile_cont(x, 0.5) AS median,
       if(count(iqr) > 0, count(*) FILTER (outside), NULL) AS outlier_count
FROM ({fenced_values})
WHERE label IS NOT NULL
GROUP BY label, feature
