SELECT flow_id, e.log_packet_count, e.duration, e.bytes_per_second, e.ttl_mean, e.ttl_std,
       e.window_std, e.is_burst, f.label,
       (dense_rank() OVER (ORDER BY f.label) - 1)::INT AS label_index
FROM ({gold_csv_export}) e
JOIN flow_features f USING (flow_id)
WHERE f.label IS NOT NULL
