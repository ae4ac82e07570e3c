-- Fragment: the aggregates that describe a group of keyed packets.
first(ip_src ORDER BY t NULLS LAST, id) AS src_ip,
first(ip_dst ORDER BY t NULLS LAST, id) AS dst_ip,
first(sport ORDER BY t NULLS LAST, id) AS src_port,
first(dport ORDER BY t NULLS LAST, id) AS dst_port,
min(t) AS start_time,
max(t) AS end_time,
max(t) - min(t) AS duration,
count(*) AS packet_count,
sum(frame_len)::BIGINT AS total_bytes,
avg(frame_len) AS avg_packet_size,
count(*) FILTER (tcp_flags = '0x0002') AS syn_count,
count(*) FILTER (tcp_flags IN ('0x0010', '0x0011', '0x0012', '0x0018', '0x0019')) AS ack_count,
count(*) FILTER (tcp_flags IN ('0x0001', '0x0011', '0x0019')) AS fin_count,
count(*) FILTER (tcp_flags IN ('0x0004', '0x0014')) AS rst_count,
count(*) FILTER (tcp_flags IN ('0x0018', '0x0019')) AS psh_count,
count(DISTINCT tcp_flags) FILTER (tcp_flags IN ('0x0002', '0x0012', '0x0010')) = 3
    AS handshake_complete,
fin_count > 0 AS proper_close,
avg(ip_ttl) AS ttl_mean,
stddev_samp(ip_ttl) AS ttl_std,
avg(tcp_window_size) AS window_mean,
stddev_samp(tcp_window_size) AS window_std,
max(tcp_options_mss_val) AS mss,
count(tcp_options_sack_perm) > 0 AS sack_permitted
