SELECT id, p.session_id, protocol, rule_no,
       row_number() OVER in_session AS packet_no,
       ip_src = first(ip_src) OVER in_session AS from_initiator,
       frame_time_epoch,
       t - lag(t) OVER in_session AS gap_seconds,
       frame_len, tcp_flags
FROM ({keyed_packets}) p
JOIN (SELECT *, {rule_columns} FROM ({silver_refresh})) s
    ON p.session_id = s.session_id AND ip_proto IS NOT DISTINCT FROM protocol
WHERE label = 'malicious'
WINDOW in_session AS (PARTITION BY p.session_id, protocol ORDER BY t NULLS LAST, id)
