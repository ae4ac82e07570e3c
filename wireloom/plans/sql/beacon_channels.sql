WITH channel_starts AS (
    SELECT DISTINCT src_ip, dst_ip, coalesce(dst_port, 0) AS dst_port,
           coalesce(protocol, 0) AS protocol, start_time
    FROM session_archive
    WHERE isfinite(start_time)
), gaps AS (
    SELECT *, start_time - lag(start_time) OVER channel AS gap
    FROM channel_starts
    WINDOW channel AS (PARTITION BY src_ip, dst_ip, dst_port, protocol ORDER BY start_time)
)
SELECT src_ip, dst_ip, dst_port, protocol, count(*) AS starts, avg(gap) AS mean_gap,
       stddev_samp(gap) / avg(gap) AS gap_variation
FROM gaps
GROUP BY ALL
HAVING starts >= 5 AND gap_variation <= 0.1
