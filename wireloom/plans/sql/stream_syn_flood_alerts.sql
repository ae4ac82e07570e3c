SELECT (floor(t / 30) * 30 - back)::BIGINT AS window_start,
       if(tcp_flags = '0x0002', ip_dst, ip_src) AS target_ip,
       count(*) FILTER (tcp_flags = '0x0002') AS syn_count,
       count(*) FILTER (tcp_flags = '0x0012') AS syn_ack_count,
       count(DISTINCT ip_src) FILTER (tcp_flags = '0x0002') AS sources
FROM (SELECT *, unnest([0, 30]) AS back FROM ({keyed_packets}))
WHERE isfinite(t) AND tcp_flags IN ('0x0002', '0x0012')
GROUP BY ALL
HAVING syn_count >= 20 AND syn_count > 2 * syn_ack_count
