SELECT session_id, segment_no, src_ip, start_time, end_time, packet_count, total_bytes,
       handshake_complete, label
FROM ({idle_segments})
