SELECT src_ip, (floor(start_time / 3600) * 3600)::BIGINT AS hour_start,
       count(*) AS probes,
       count(DISTINCT (dst_ip, coalesce(dst_port, 0))) AS targets,
       count(DISTINCT dst_ip) AS hosts,
       count(DISTINCT coalesce(dst_port, 0)) AS ports,
       if(hosts > ports, 'horizontal', 'vertical') AS scan_kind
FROM session_archive
WHERE syn_count > 0 AND NOT handshake_complete AND isfinite(start_time)
GROUP BY src_ip, hour_start
HAVING targets >= 10
