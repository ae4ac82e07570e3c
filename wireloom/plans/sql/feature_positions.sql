SELECT column_name AS feature, column_index AS place
FROM duckdb_columns()
WHERE table_name = 'flow_features' AND column_name NOT IN ('flow_id', 'label', 'created_at')
