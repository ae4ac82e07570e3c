SELECT *
FROM (
    SELECT flow_id, feature,
           coalesce((v - avg(v) OVER whole) / nullif(stddev_pop(v) OVER whole, 0), 0) AS z
    FROM (SELECT *, coalesce(x, 0) AS v FROM ({reduced_feature_values}))
    WINDOW whole AS (PARTITION BY feature)
) PIVOT (first(z) FOR feature IN ({reduced_feature_names}))
