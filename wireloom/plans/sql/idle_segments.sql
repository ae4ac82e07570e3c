WITH gaps AS (
    SELECT *, t - lag(t) OVER (PARTITION BY session_id ORDER BY t, id) AS gap
    FROM ({keyed_packets})
    WHERE isfinite(t)
), numbered AS (
    SELECT *,
           1 + count(*) FILTER (gap > 600) OVER (PARTITION BY session_id ORDER BY t, id) segment_no
    FROM gaps
)
SELECT *, {rule_columns}
FROM (
    SELECT session_id, segment_no, min(id) AS first_id, {session_measures}
    FROM numbered
    GROUP BY session_id, segment_no
)
