WITH checked (table_name, column_name, rules, cell) AS (
    SELECT 'bronze_packets', 'id', ['not_null', 'unique'], id::TEXT FROM bronze_packets
    UNION ALL
    SELECT 'session_archive', 'session_id', ['not_null', 'unique'], session_id FROM session_archive
    UNION ALL
    SELECT 'session_archive', 'src_ip', ['not_null'], src_ip FROM session_archive
    UNION ALL
    SELECT 'session_archive', 'dst_ip', ['not_null'], dst_ip FROM session_archive
    UNION ALL
    SELECT 'flow_features', 'flow_id', ['not_null', 'unique'], flow_id FROM flow_features
    UNION ALL
    SELECT 'anomaly_findings', 'anomaly_id', ['not_null', 'unique'], anomaly_id::TEXT
    FROM anomaly_findings
    UNION ALL
    SELECT 'anomaly_findings', 'src_ip', ['not_null'], src_ip FROM anomaly_findings
    UNION ALL
    SELECT 'anomaly_findings', 'severity', ['allowed'], severity FROM anomaly_findings
)
SELECT table_name, column_name, rule_name, count(*) AS rows_checked,
       CASE rule_name
           WHEN 'not_null' THEN count(*) - count(cell)
           WHEN 'unique' THEN count(cell) - count(DISTINCT cell)
           ELSE count(*) FILTER (cell NOT IN ('low', 'medium', 'high', 'critical'))
       END AS violations,
       violations = 0 AS passed
FROM (SELECT *, unnest(rules) AS rule_name FROM checked)
GROUP BY table_name, column_name, rule_name
