SELECT session_id, count(*) AS estimated_packets, (sum(count(*)) OVER ())::BIGINT AS total_packets
FROM ({keyed_packets})
GROUP BY session_id
QUALIFY 500 * estimated_packets >= total_packets
