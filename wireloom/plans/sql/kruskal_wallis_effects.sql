-- H in its textbook form, from rank sums and the tie correction, for all 18 features.
WITH ranked AS (
    SELECT feature, label, (rank() OVER sorted + count(*) OVER sorted) / 2 AS r,
           count(*) OVER (PARTITION BY feature, x) AS tied
    FROM ({all_feature_values})
    WHERE x IS NOT NULL AND label IS NOT NULL
    WINDOW sorted AS (PARTITION BY feature ORDER BY x)
), classes AS (
    SELECT feature, count(*) AS size, sum(r) AS rank_sum, sum(tied * tied - 1) AS tie_term
    FROM ranked
    GROUP BY feature, label
), sums AS (
    SELECT feature, count(*) AS k, sum(size)::DOUBLE AS n, sum(rank_sum ^ 2 / size) AS spread,
           1 - sum(tie_term) / (n ^ 3 - n) AS correction,
           (SELECT count(*) FROM flow_features) AS flows
    FROM classes
    GROUP BY feature
)
SELECT feature, k, (12 * spread / (n * (n + 1)) - 3 * (n + 1)) / correction AS h_statistic,
       if(flows > k, greatest(0, (h_statistic - k + 1) / (flows - k)), 0) AS eta_squared
FROM sums
WHERE k > 1 AND correction > 0
