SELECT prediction_id, flow_id,
       ['very_low', 'low', 'medium', 'high', 'very_high'][tier] AS confidence_level,
       ['ALLOW - Traffic appears benign', 'MONITOR - Possible anomaly detected',
        'INVESTIGATE - Suspicious activity detected', 'BLOCK - Likely malware detected',
        'BLOCK IMMEDIATELY - High confidence malware detected'][tier] AS recommendation
FROM (
    SELECT *, nullif(malicious_probability, 'nan'::DOUBLE) AS p,
           1 + (p >= 0.30)::INT + (p >= 0.50)::INT + (p >= 0.75)::INT + (p >= 0.90)::INT AS tier
    FROM prediction_log
)
