SELECT count(*) AS total_sessions,
       count(*) FILTER (handshake_complete) AS complete_handshakes,
       count(*) FILTER (NOT handshake_complete) AS incomplete_handshakes,
       round(10000 * complete_handshakes / nullif(total_sessions, 0)) / 100 AS complete_percentage
FROM session_archive
