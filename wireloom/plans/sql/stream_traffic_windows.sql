SELECT (floor(frame_time_epoch / 300) * 300)::BIGINT AS window_start,
       CASE WHEN ip_src IS NULL OR ip_dst IS NULL THEN 'non_ip'
            WHEN ip_proto = 6 THEN 'tcp' WHEN ip_proto = 17 THEN 'udp'
            WHEN ip_proto = 1 THEN 'icmp' ELSE 'other' END AS traffic_kind,
       count(*) AS packets,
       sum(coalesce(frame_len, 0))::BIGINT AS total_bytes,
       count(*) FILTER (tcp_flags = '0x0002') AS syn_count,
       count(*) FILTER (tcp_flags IN ('0x0004', '0x0014')) AS rst_count
FROM bronze_packets
WHERE isfinite(frame_time_epoch)
GROUP BY ALL
