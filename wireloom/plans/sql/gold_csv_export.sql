SELECT flow_id,
       if(isfinite(COLUMNS([{reduced_feature_names}])::DOUBLE),
          COLUMNS([{reduced_feature_names}])::DOUBLE, NULL),
       nullif(label, '') AS label
FROM flow_features
