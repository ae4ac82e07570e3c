SELECT * EXCLUDE (bits),
       tcp_flags IN ('0x0001', '0x0002', '0x0004', '0x0010', '0x0011', '0x0012', '0x0014',
                     '0x0018', '0x0019') AS counted,
       bits & 1 > 0 AS has_fin, bits & 2 > 0 AS has_syn, bits & 4 > 0 AS has_rst,
       bits & 8 > 0 AS has_psh, bits & 16 > 0 AS has_ack
FROM (
    SELECT tcp_flags, count(*) AS packets, count(DISTINCT session_id) AS sessions,
           if(regexp_full_match(tcp_flags, '0x[0-9a-fA-F]{4}'), try_cast(tcp_flags AS INT), NULL)
               AS bits
    FROM ({keyed_packets})
    WHERE tcp_flags IS NOT NULL
    GROUP BY tcp_flags
)
