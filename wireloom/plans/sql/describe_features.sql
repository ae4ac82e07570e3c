SELECT feature, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std,
       min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
       quantile_cont(x, 0.75) AS q3, max(x) AS max_value,
       CASE WHEN count(x) >= 3 THEN if(min(x) = max(x), 0, skewness(x)) END AS skewness,
       CASE WHEN count(x) >= 4 THEN if(min(x) = max(x), 0, kurtosis(x)) END AS kurtosis,
       count(*) FILTER (x = 0) AS zero_count, count(*) - count(x) AS null_count,
       coalesce(abs(skewness) > 2, false) AS high_skew,
       coalesce(kurtosis > 5, false) AS high_kurtosis
FROM ({reduced_feature_values})
GROUP BY feature
