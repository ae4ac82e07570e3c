WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY t, id) AS place
    FROM ({keyed_packets})
    WHERE isfinite(t)
), opened AS (
    SELECT *,
           min(place) FILTER (tcp_flags = '0x0002') OVER whole AS syn,
           arg_min(ip_src, place) FILTER (tcp_flags = '0x0002') OVER whole AS client_ip
    FROM ordered
    WINDOW whole AS (PARTITION BY session_id)
), answered AS (
    SELECT *,
           min(place) FILTER (tcp_flags = '0x0012' AND place > syn AND ip_src != client_ip)
               OVER (PARTITION BY session_id) AS syn_ack
    FROM opened
    WHERE syn IS NOT NULL
)
SELECT session_id, client_ip,
       min(t) FILTER (place = syn) AS syn_time,
       min(t) FILTER (place = syn_ack) AS syn_ack_time,
       min(t) FILTER (tcp_flags = '0x0010' AND ip_src = client_ip AND place > syn_ack) AS ack_time,
       ack_time - syn_time AS setup_seconds,
       count(*) FILTER (tcp_flags = '0x0002' AND ip_src = client_ip AND place > syn
                        AND (syn_ack IS NULL OR place < syn_ack)) AS syn_retries,
       CASE WHEN syn_ack_time IS NULL THEN 'unanswered'
            WHEN ack_time IS NULL THEN 'half_open' ELSE 'established' END AS outcome
FROM answered
GROUP BY session_id, client_ip
