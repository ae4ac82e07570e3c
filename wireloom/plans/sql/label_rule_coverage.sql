SELECT rule_no, rule_name, rules.label,
       count(session_id) AS sessions,
       coalesce(sum(packet_count), 0)::BIGINT AS packets,
       round(10000 * sessions / nullif(sum(sessions) OVER (), 0)) / 100 AS percentage
FROM (VALUES
    (1, 'port_scan', 'malicious'), (2, 'command_and_control', 'malicious'),
    (3, 'exfiltration', 'malicious'), (4, 'reset_attack', 'malicious'),
    (5, 'unstarted_medium', 'suspicious'), (6, 'very_long', 'suspicious'),
    (7, 'high_rate', 'suspicious'), (8, 'unstarted_small', 'suspicious'),
    (9, 'clean_close', 'benign'), (10, 'short_exchange', 'benign'),
    (11, 'single_packet', 'background'), (12, 'chatter', 'background'),
    (13, 'unexplained', 'suspicious')
) rules (rule_no, rule_name, label)
LEFT JOIN ({labelled_sessions}) USING (rule_no)
GROUP BY rule_no, rule_name, rules.label
