SELECT label, {class_measures}, sum(packet_count)::BIGINT AS total_packets
FROM (SELECT *, {rule_columns} FROM ({silver_refresh}))
GROUP BY label
