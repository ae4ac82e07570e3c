SELECT flow_id, feature,
       (rank() OVER sorted + count(*) OVER sorted) / 2 AS mid_rank,
       mid_rank / count(*) OVER (PARTITION BY feature) AS rank_share
FROM ({reduced_feature_values})
WHERE x IS NOT NULL
WINDOW sorted AS (PARTITION BY feature ORDER BY x)
