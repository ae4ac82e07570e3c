SELECT session_id,
       (row_number() OVER (ORDER BY packet_count DESC NULLS LAST, session_id))::INT AS size_rank,
       packet_count, syn_count, ack_count, handshake_complete
FROM session_archive
WHERE syn_count > 0
QUALIFY size_rank <= 10
