WITH cells AS ({all_feature_values})
SELECT a.feature AS feature1, b.feature AS feature2, count(a.x + b.x) AS pair_count,
       nullif(corr(a.x, b.x), 'nan'::DOUBLE) AS correlation
FROM cells a
JOIN cells b USING (flow_id)
GROUP BY ALL
