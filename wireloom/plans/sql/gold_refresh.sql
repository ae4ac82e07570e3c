SELECT session_id AS flow_id,
       CASE WHEN packet_count > -1 THEN log10(packet_count::DOUBLE + 1) END AS log_packet_count,
       duration,
       packet_count / elapsed AS packets_per_second,
       total_bytes / elapsed AS bytes_per_second,
       avg_packet_size,
       COLUMNS('^(syn|ack|rst|fin)_count$') / packets AS '\1_ratio',
       handshake_complete, proper_close, ttl_mean, ttl_std, window_mean, window_std,
       mss IS NOT NULL AS mss_present,
       sack_permitted AS sack_present,
       packets_per_second > 100 AS is_burst,
       label
FROM (
    SELECT *, nullif(duration, 0) AS elapsed, nullif(packet_count, 0) AS packets
    FROM ({labelled_sessions})
)
