SELECT feature, flow_id, x AS feature_value
FROM ({reduced_feature_values})
WHERE x IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feature ORDER BY md5('42:' || flow_id), flow_id) <= 5000
