SELECT prediction_id,
       CASE decided_by WHEN 'trusted_host' THEN 'benign' WHEN 'volume' THEN 'malicious'
                       ELSE predicted_class END AS final_class,
       decided_by, final_class IS DISTINCT FROM predicted_class AS changed
FROM (
    SELECT prediction_id,
           CASE WHEN src_ip IN (SELECT ip FROM trusted_hosts)
                  OR dst_ip IN (SELECT ip FROM trusted_hosts) THEN 'trusted_host'
                WHEN packet_count > 1000000 THEN 'volume' ELSE 'model' END AS decided_by,
           predicted_class
    FROM prediction_log
)
