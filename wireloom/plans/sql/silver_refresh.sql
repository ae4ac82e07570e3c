SELECT session_id, ip_proto AS protocol, {session_measures}
FROM ({keyed_packets})
GROUP BY session_id, ip_proto
