SELECT *
FROM ({all_correlations})
WHERE feature1 IN ({reduced_feature_names}) AND feature2 IN ({reduced_feature_names})
