SELECT *
FROM anomaly_findings
WHERE anomaly_id IS NOT NULL AND src_ip IS NOT NULL
  AND (severity IS NULL OR severity IN ('low', 'medium', 'high', 'critical'))
  AND (evidence IS NULL OR json_valid(evidence))
QUALIFY 1 = row_number() OVER (
    PARTITION BY anomaly_id
    ORDER BY detected_at DESC NULLS LAST, anomaly_score DESC NULLS LAST,
             confidence DESC NULLS LAST, src_ip DESC, detection_method DESC NULLS LAST,
             anomaly_type DESC NULLS LAST, severity DESC NULLS LAST, evidence DESC NULLS LAST
)
