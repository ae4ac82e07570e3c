SELECT session_id, first_id, start_time, end_time, packet_count, total_bytes, label
FROM ({idle_segments})
