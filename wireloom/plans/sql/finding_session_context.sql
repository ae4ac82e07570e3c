SELECT anomaly_id, f.src_ip, count(session_id) AS sessions,
       count(*) FILTER (label = 'malicious') AS malicious_sessions,
       coalesce(sum(s.total_bytes), 0)::BIGINT AS total_bytes,
       max(start_time) AS last_start_time
FROM ({anomaly_store_load}) f
LEFT JOIN ({labelled_sessions}) s
  ON s.src_ip = f.src_ip AND start_time BETWEEN epoch(detected_at) - 86400 AND epoch(detected_at)
GROUP BY anomaly_id, f.src_ip
