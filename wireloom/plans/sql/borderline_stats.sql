SELECT label || '_stats' AS category, count(session_id) AS sessions,
       round(avg(duration)) AS avg_duration, round(avg(packet_count)) AS avg_packets
FROM (VALUES ('benign'), ('suspicious')) classes (label)
LEFT JOIN ({labelled_sessions}) USING (label)
GROUP BY label
