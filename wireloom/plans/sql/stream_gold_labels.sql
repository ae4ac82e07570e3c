SELECT if(isfinite(start_time), floor(start_time / 3600) * 3600, -1)::BIGINT AS hour_start, label,
       count(*) AS sessions,
       sum(coalesce(packet_count, 0))::BIGINT AS packets,
       sum(coalesce(total_bytes, 0))::BIGINT AS total_bytes
FROM ({labelled_sessions})
GROUP BY ALL
