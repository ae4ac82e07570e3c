SELECT * FROM ({all_feature_values}) WHERE feature IN ({reduced_feature_names})
