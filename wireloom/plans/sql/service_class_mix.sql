SELECT protocol, dst_port, label, count(*) AS sessions,
       sum(coalesce(total_bytes, 0))::BIGINT AS total_bytes,
       sessions / sum(sessions) OVER (PARTITION BY protocol, dst_port) AS service_share
FROM ({labelled_sessions})
GROUP BY protocol, dst_port, label
