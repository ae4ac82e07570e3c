WITH cells AS (
    SELECT *, strftime(created_at, '%Y-%m') AS month_key, month_key = min(month_key) OVER () AS base
    FROM ({reduced_feature_values})
    WHERE created_at IS NOT NULL AND feature NOT LIKE '%ratio' AND feature != 'sack_present'
), cuts AS (
    SELECT feature,
           list_distinct(list_transform(range(1, 10), lambda k: xs[ceil(k * len(xs) / 10)::INT]))
               AS edges
    FROM (SELECT feature, list(x ORDER BY x) xs FROM cells WHERE base AND x NOTNULL GROUP BY ALL)
), counted AS (
    SELECT month_key, base, feature, count(*) AS n,
           if(x IS NULL, -1, coalesce(len(list_filter(edges, lambda e: e < x)), 0)) AS bin
    FROM cells
    LEFT JOIN cuts USING (feature)
    GROUP BY ALL
), shares AS (
    SELECT *, greatest(coalesce(n, 0) / flows, 0.0001) AS part
    FROM (
        SELECT month_key, base, feature, sum(n)::BIGINT AS flows, unnest(range(-1, 10)) AS bin
        FROM counted
        GROUP BY month_key, base, feature
    )
    LEFT JOIN counted USING (month_key, base, feature, bin)
)
SELECT a.month_key, feature, a.flows, sum((a.part - b.part) * ln(a.part / b.part)) AS psi,
       psi > 0.2 AS drifted
FROM shares a
JOIN shares b USING (feature, bin)
WHERE b.base AND NOT a.base
GROUP BY a.month_key, feature, a.flows
