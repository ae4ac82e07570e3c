-- Fragment: the aggregates that describe the sessions of one class.
count(*) AS sessions,
round(10000 * sessions / sum(sessions) OVER ()) / 100 AS percentage,
round(avg(packet_count)) AS avg_packets,
round(avg(duration)) AS avg_duration_sec,
min(packet_count) AS min_packets,
max(packet_count) AS max_packets
