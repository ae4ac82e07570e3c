-- Every session is rebuilt from all packets so far, after each batch that touches it.
WITH batched AS (
    SELECT *, coalesce(loaded_at::DATE, 'infinity'::DATE) AS batch FROM ({keyed_packets})
), snapshots AS (
    SELECT session_id, ip_proto AS protocol, upto, {session_measures}
    FROM batched
    JOIN (SELECT DISTINCT session_id AS s, ip_proto AS p, batch AS upto FROM batched)
      ON session_id = s AND ip_proto IS NOT DISTINCT FROM p AND batch <= upto
    GROUP BY session_id, ip_proto, upto
), history AS (
    SELECT *, lag(label) OVER (PARTITION BY session_id, protocol ORDER BY upto) AS label_before
    FROM (SELECT *, {rule_columns} FROM snapshots)
)
SELECT session_id AS flow_id, protocol,
       last(packet_count ORDER BY upto) AS packet_count,
       last(duration ORDER BY upto) AS duration,
       last(ttl_std ORDER BY upto) AS ttl_std,
       last(history.label ORDER BY upto) AS label,
       first(history.label ORDER BY upto) AS first_label,
       count(*)::INT AS batches,
       (count(*) FILTER (history.label != label_before))::INT AS label_changes
FROM history
GROUP BY session_id, protocol
