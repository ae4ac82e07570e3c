-- Fragment: the number of the first label rule that a session passes, and that rule's class.
list_position([
    NOT handshake_complete AND syn_count > 0 AND packet_count < 10,
    NOT handshake_complete AND syn_count = 0 AND packet_count > 100 AND duration > 60,
    packet_count > 10000 AND duration > 0,
    rst_count > 0 AND packet_count < 5,
    NOT handshake_complete AND syn_count = 0 AND packet_count BETWEEN 50 AND 100,
    handshake_complete AND duration > 3600 AND packet_count > 1000,
    handshake_complete AND duration != 0 AND packet_count / duration > 500,
    NOT handshake_complete AND syn_count = 0 AND packet_count BETWEEN 10 AND 50,
    handshake_complete AND proper_close
        AND duration BETWEEN 0.1 AND 600 AND packet_count BETWEEN 5 AND 1000,
    handshake_complete AND packet_count BETWEEN 3 AND 50 AND duration < 10,
    packet_count = 1,
    NOT handshake_complete AND packet_count BETWEEN 2 AND 5 AND duration < 1,
    true
], true) AS rule_no,
CASE WHEN rule_no <= 4 THEN 'malicious'
     WHEN rule_no IN (9, 10) THEN 'benign'
     WHEN rule_no IN (11, 12) THEN 'background'
     ELSE 'suspicious' END AS label
