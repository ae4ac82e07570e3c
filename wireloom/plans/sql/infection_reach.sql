WITH RECURSIVE seeds AS (
    SELECT src_ip AS ip, epoch(detected_at) AS since
    FROM ({anomaly_store_load})
    WHERE severity = 'critical' AND detected_at IS NOT NULL
), attacks AS (
    SELECT * FROM ({labelled_sessions}) WHERE label = 'malicious' AND isfinite(start_time)
), exposures (ip, since) AS (
    SELECT * FROM seeds
    UNION
    SELECT dst_ip, start_time FROM exposures JOIN attacks ON src_ip = ip AND since <= start_time
)
SELECT ip, min(since) AS exposed_at, ip IN (SELECT ip FROM seeds) AS flagged
FROM exposures
GROUP BY ip
