WITH RECURSIVE used AS (
    SELECT src_ip, dst_ip
    FROM ({labelled_sessions})
    WHERE label = 'malicious'
      AND src_ip NOT IN (SELECT ip FROM trusted_hosts)
      AND dst_ip NOT IN (SELECT ip FROM trusted_hosts)
), links (a, b) AS (
    SELECT src_ip, dst_ip FROM used UNION SELECT dst_ip, src_ip FROM used
), reached (ip, origin) AS (
    SELECT a, a FROM links
    UNION
    SELECT b, origin FROM reached JOIN links ON a = ip WHERE origin < b
), members AS (
    SELECT ip, min(origin) AS cluster_id FROM reached GROUP BY ip
)
SELECT ip, cluster_id, count(*) OVER whole AS cluster_hosts,
       (sum(started) OVER whole)::BIGINT AS cluster_sessions
FROM members
LEFT JOIN (SELECT src_ip AS ip, count(*) AS started FROM used GROUP BY ip) USING (ip)
WINDOW whole AS (PARTITION BY cluster_id)
