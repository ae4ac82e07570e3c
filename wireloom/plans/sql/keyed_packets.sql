-- Packets with both addresses, with their ports and session id.
SELECT *,
       CASE WHEN ip_src < ip_dst THEN src_end || '-' || dst_end ELSE dst_end || '-' || src_end END
           || '-' || coalesce(ip_proto, 0) AS session_id
FROM (
    SELECT *,
           frame_time_epoch AS t,
           coalesce(tcp_srcport, udp_srcport) AS sport,
           coalesce(tcp_dstport, udp_dstport) AS dport,
           ip_src || ':' || coalesce(sport, 0) AS src_end,
           ip_dst || ':' || coalesce(dport, 0) AS dst_end
    FROM bronze_packets
    WHERE ip_src IS NOT NULL AND ip_dst IS NOT NULL
)
