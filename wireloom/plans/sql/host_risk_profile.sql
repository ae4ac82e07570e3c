WITH ends AS (
    SELECT *, unnest([src_ip, dst_ip]) AS ip, unnest([dst_ip, src_ip]) AS peer,
           unnest([true, false]) AS started
    FROM ({labelled_sessions})
)
SELECT ip,
       count(*) FILTER (started) AS sessions_out,
       count(*) FILTER (NOT started) AS sessions_in,
       count(*) FILTER (started AND label = 'malicious') AS malicious_out,
       count(*) FILTER (started AND label = 'suspicious') AS suspicious_out,
       count(*) FILTER (NOT started AND label = 'malicious') AS malicious_in,
       coalesce(sum(total_bytes) FILTER (started), 0)::BIGINT AS bytes_out,
       count(DISTINCT peer) FILTER (peer != ip) AS peers,
       malicious_out / nullif(sessions_out, 0) AS malicious_share
FROM ends
GROUP BY ip
